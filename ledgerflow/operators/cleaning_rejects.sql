-- Raw rows that give no cleaned row, with the first step that drops each.
SELECT file_name, line_no, transaction_id, reason FROM (
    SELECT file_name, line_no, transaction_id,
           CASE WHEN row_number() OVER (
                    PARTITION BY transaction_id ORDER BY batch_date, file_name, line_no) > 1 THEN 'duplicate'
                WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
                WHEN NOT coalesce(lower(trim(status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'completed', false) THEN 'not_completed' END AS reason
    FROM txn_raw
) WHERE reason IS NOT NULL
