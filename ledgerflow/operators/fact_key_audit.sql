-- Ids stored on two or more rows (null as one value), with distinct versions.
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (transaction_id, date, merchant, category, amount, currency, status,
                       account_id, fee_amount, net_amount, is_large_transaction,
                       transaction_year, transaction_month, transaction_quarter,
                       processed_at)) AS versions,
       max(processed_at) AS latest_processed_at
FROM fact_txn
GROUP BY transaction_id
HAVING count(*) >= 2
