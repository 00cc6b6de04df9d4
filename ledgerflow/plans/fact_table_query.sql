-- Volume and fees of each paying account in the last quarter of 2024.
SELECT account_id, count(*) AS transaction_count, sum(amount) AS total_volume, sum(fee_amount) AS total_fees
FROM fact_txn WHERE transaction_year = 2024 AND transaction_quarter = 4 GROUP BY account_id
