-- Daily category volume without and with rows that arrived two or more days late.
WITH first_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id ORDER BY batch_date, file_name, line_no) AS rn
        FROM txn_raw
    ) WHERE rn = 1 AND amount > 0
),
standardized AS (
    SELECT transaction_id,
           CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
           array_to_string(list_transform(
               regexp_extract_all(trim(coalesce(merchant, 'Unknown Merchant'), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '\p{L}+|\P{L}+'),
               lambda p: upper(p[1]) || lower(p[2:])), '') AS merchant,
           array_to_string(list_transform(
               regexp_extract_all(trim(coalesce(category, 'Uncategorized'), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '\p{L}+|\P{L}+'),
               lambda p: upper(p[1]) || lower(p[2:])), '') AS category,
           amount,
           upper(trim(currency, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS currency,
           lower(trim(status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS status,
           account_id, fee_amount, batch_date
    FROM first_lines
),
cleaned AS (
    SELECT transaction_id, date, nullif(merchant, '') AS merchant,
           nullif(category, '') AS category, amount, currency, status, account_id, fee_amount,
           CAST(amount - fee_amount AS DECIMAL(18,2)) AS net_amount,
           CAST(CASE WHEN amount >= 50000 THEN 1 ELSE 0 END AS INTEGER) AS is_large_transaction,
           CAST(year(date) AS INTEGER) AS transaction_year,
           CAST(month(date) AS INTEGER) AS transaction_month,
           CAST(quarter(date) AS INTEGER) AS transaction_quarter,
           TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processed_at, batch_date
    FROM standardized
    WHERE status = 'completed'
),
grouped AS (
    SELECT date, category, count(*) FILTER (batch_date - date < 2) AS published_count, count(*) AS reloaded_count,
           coalesce(sum(amount) FILTER (batch_date - date < 2), 0) AS published_volume, sum(amount) AS reloaded_volume
    FROM cleaned WHERE date IS NOT NULL GROUP BY date, category
),
shared AS (
    SELECT *, sum(published_volume) OVER (PARTITION BY date) AS p, sum(reloaded_volume) OVER (PARTITION BY date) AS r FROM grouped
)
SELECT date, category, published_count, reloaded_count, published_volume, reloaded_volume,
       CASE WHEN p <> 0 THEN CAST((20000 * CAST(published_volume * 100 AS HUGEINT) + CAST(p * 100 AS HUGEINT)) // (2 * CAST(p * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.01 END AS published_pct,
       CASE WHEN r <> 0 THEN CAST((20000 * CAST(reloaded_volume * 100 AS HUGEINT) + CAST(r * 100 AS HUGEINT)) // (2 * CAST(r * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.01 END AS reloaded_pct
FROM shared
