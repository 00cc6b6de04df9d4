-- Staged values longer than the warehouse column widths.
SELECT stage_seq, column_name, length, width
FROM (
    SELECT stage_seq, 'transaction_id' AS column_name, CAST(length(transaction_id) AS INTEGER) AS length, 20 AS width FROM txn_staged
    UNION ALL SELECT stage_seq, 'merchant', CAST(length(merchant) AS INTEGER), 100 FROM txn_staged
    UNION ALL SELECT stage_seq, 'category', CAST(length(category) AS INTEGER), 50 FROM txn_staged
    UNION ALL SELECT stage_seq, 'currency', CAST(length(currency) AS INTEGER), 5 FROM txn_staged
    UNION ALL SELECT stage_seq, 'status', CAST(length(status) AS INTEGER), 20 FROM txn_staged
    UNION ALL SELECT stage_seq, 'account_id', CAST(length(account_id) AS INTEGER), 20 FROM txn_staged
)
WHERE length > width
