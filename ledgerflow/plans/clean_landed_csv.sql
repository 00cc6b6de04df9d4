-- Landed CSV lines parsed by header, then the accepted ones cleaned together.
WITH lines AS (
    SELECT file_name, batch_date, line_no, line,
           regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^' || chr(65279), '')
                               ELSE line END, '\r$', '') AS text
    FROM landing_lines
    WHERE true
),
split AS (
    SELECT *,
           list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                              THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM lines
),
headers AS (
    SELECT file_name, fields AS header,
           list_filter(['transaction_id', 'date', 'merchant', 'category', 'amount', 'currency',
                        'status', 'account_id', 'fee_amount'],
                       lambda c: NOT list_contains(fields, c)) AS missing
    FROM split WHERE line_no = 1
),
picked AS (
    SELECT s.file_name, s.batch_date, s.line_no, s.line, s.fields, h.header, h.missing,
           list_transform(['transaction_id', 'date', 'merchant', 'category', 'amount', 'currency',
                           'status', 'account_id', 'fee_amount'],
               lambda c: CASE WHEN h.header IS NULL OR NOT list_contains(h.header, c) THEN NULL
                              ELSE s.fields[list_position(h.header, c)] END) AS raw_values
    FROM split s LEFT JOIN headers h ON s.file_name = h.file_name
    WHERE s.line_no > 1 AND s.text <> ''
),
valued AS (
    SELECT *, list_transform(raw_values,
               lambda v: CASE WHEN v IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN NULL ELSE v END) AS v
    FROM picked
),
money AS (
    SELECT *,
           trim(v[5], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS amount_text, trim(v[9], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS fee_text
    FROM valued
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  OR regexp_full_match(amount_text, '[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?')
                THEN CAST(round(CAST(replace(amount_text, ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))
           END AS amount,
           CASE WHEN regexp_full_match(fee_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  OR regexp_full_match(fee_text, '[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?')
                THEN CAST(round(CAST(replace(fee_text, ',', '') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))
           END AS fee_amount
    FROM money
),
classified AS (
    SELECT v[1] AS transaction_id, v[2] AS date, v[3] AS merchant, v[4] AS category, amount,
           v[6] AS currency, v[7] AS status, v[8] AS account_id, fee_amount,
           batch_date, file_name, line_no, line,
           CASE WHEN header IS NULL OR len(missing) > 0 THEN 'missing_columns'
                WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN (v[5] IS NOT NULL AND amount IS NULL) OR (v[9] IS NOT NULL AND fee_amount IS NULL)
                THEN 'bad_number' END AS reason
    FROM typed
),
first_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id ORDER BY batch_date, file_name, line_no) AS rn
        FROM classified WHERE reason IS NULL
    ) WHERE rn = 1 AND amount > 0
),
standardized AS (
    SELECT transaction_id,
           CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
                WHEN regexp_matches(date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS date,
           array_to_string(list_transform(
               regexp_extract_all(trim(coalesce(merchant, 'Unknown Merchant'), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '\p{L}+|\P{L}+'),
               lambda p: upper(p[1]) || lower(p[2:])), '') AS merchant,
           array_to_string(list_transform(
               regexp_extract_all(trim(coalesce(category, 'Uncategorized'), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '\p{L}+|\P{L}+'),
               lambda p: upper(p[1]) || lower(p[2:])), '') AS category,
           amount,
           upper(trim(currency, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS currency,
           lower(trim(status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS status,
           account_id, fee_amount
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
           TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processed_at
    FROM standardized
    WHERE status = 'completed'
)
SELECT * FROM cleaned
