-- Accounts and days with several transactions of a large sum.
SELECT account_id, date, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(38,2)) AS total_volume
FROM fact_txn
WHERE account_id IS NOT NULL AND date IS NOT NULL
GROUP BY account_id, date
HAVING count(*) >= 2 AND sum(amount) >= 50000
