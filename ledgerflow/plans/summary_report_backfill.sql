-- For each run date the category summary over the latest surviving line of each id so far.
WITH firsts AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id, batch_date ORDER BY file_name, line_no) AS rn
    FROM txn_raw
),
first_lines AS (SELECT * EXCLUDE (rn) FROM firsts WHERE rn = 1 AND amount > 0),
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
held AS (
    SELECT *, lead(batch_date) OVER (PARTITION BY transaction_id ORDER BY batch_date) AS until FROM cleaned
),
grouped AS (
    SELECT r.batch_date, category, count(*) AS transaction_count, sum(amount) AS total_volume,
           sum(fee_amount) AS total_fees, sum(net_amount) AS net_volume
    FROM (SELECT DISTINCT batch_date FROM txn_raw) r
    JOIN held h ON h.batch_date <= r.batch_date AND (until IS NULL OR until > r.batch_date)
    GROUP BY r.batch_date, category
),
shared AS (SELECT *, sum(total_volume) OVER (PARTITION BY batch_date) AS whole FROM grouped)
SELECT batch_date, category, transaction_count, total_volume,
       CAST((2 * CAST(total_volume * 100 AS HUGEINT) + transaction_count) // (2 * transaction_count) AS DECIMAL(30,0)) * 0.01 AS avg_transaction,
       total_fees, net_volume, CAST((20000 * CAST(total_volume * 100 AS HUGEINT) + CAST(whole * 100 AS HUGEINT)) // (2 * CAST(whole * 100 AS HUGEINT)) AS DECIMAL(20,0)) * 0.01 AS volume_pct
FROM shared
