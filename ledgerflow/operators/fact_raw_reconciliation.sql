-- Loaded ids whose last raw line is no longer completed.
WITH last_line AS (
    SELECT transaction_id,
           arg_max_null(lower(trim(status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), (batch_date, file_name, line_no)) AS last_status,
           arg_max_null(batch_date, (batch_date, file_name, line_no)) AS last_batch_date
    FROM txn_raw
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
),
loaded AS (
    SELECT transaction_id, count(*) AS fact_rows
    FROM fact_txn
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT l.transaction_id, last_status, last_batch_date, fact_rows
FROM last_line l JOIN loaded f ON l.transaction_id = f.transaction_id
WHERE last_status IS NULL OR last_status <> 'completed'
