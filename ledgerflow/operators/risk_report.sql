-- Rows whose stored large flag is 1, largest amount first.
SELECT transaction_id, date, merchant, category, amount, currency, account_id
FROM fact_txn
WHERE is_large_transaction = 1
ORDER BY amount DESC, transaction_id
