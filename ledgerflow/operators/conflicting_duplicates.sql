-- Ids whose lines disagree in any of the nine value columns.
SELECT transaction_id, count(*) AS line_count,
       count(DISTINCT (transaction_id, date, merchant, category, amount, currency, status,
                       account_id, fee_amount)) AS versions
FROM txn_raw
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING versions >= 2
