-- Ids sent on two or more run dates, with the status of their first and last line.
SELECT transaction_id,
       count(DISTINCT batch_date) AS batch_count,
       count(*) AS line_count,
       min(batch_date) AS first_batch,
       max(batch_date) AS last_batch,
       arg_min_null(lower(trim(status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), (batch_date, file_name, line_no)) AS first_status,
       arg_max_null(lower(trim(status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), (batch_date, file_name, line_no)) AS last_status
FROM txn_raw
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(DISTINCT batch_date) >= 2
