-- First line of each transaction id in arrival order; null ids form one id.
SELECT transaction_id, date, merchant, category, amount, currency, status, account_id,
       fee_amount, batch_date, file_name, line_no
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id ORDER BY batch_date, file_name, line_no) AS rn
    FROM txn_raw
)
WHERE rn = 1
