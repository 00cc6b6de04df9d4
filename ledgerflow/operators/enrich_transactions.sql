-- Raw rows with net amount, large flag, calendar parts of the ISO date and the run time.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
    FROM txn_raw
)
SELECT transaction_id, date, merchant, category, amount, currency, status, account_id,
       fee_amount, batch_date, file_name, line_no,
       CAST(amount - fee_amount AS DECIMAL(18,2)) AS net_amount,
       CAST(CASE WHEN amount >= 50000 THEN 1 ELSE 0 END AS INTEGER) AS is_large_transaction,
       CAST(year(d) AS INTEGER) AS transaction_year,
       CAST(month(d) AS INTEGER) AS transaction_month,
       CAST(quarter(d) AS INTEGER) AS transaction_quarter,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processed_at
FROM parsed
