-- Rows left after each cleaning step, in one row.
WITH first_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id ORDER BY batch_date, file_name, line_no) AS rn
        FROM txn_raw
    ) WHERE rn = 1
)
SELECT (SELECT count(*) FROM txn_raw) AS rows_read,
       count(*) AS after_dedupe,
       count(*) FILTER (WHERE amount > 0) AS after_amount,
       count(*) FILTER (WHERE amount > 0 AND lower(trim(status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'completed') AS after_status,
       count(*) FILTER (WHERE amount > 0 AND lower(trim(status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'completed'
                        AND amount >= 50000) AS large_count
FROM first_lines
