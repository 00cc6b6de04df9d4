-- Null merchant and category replaced by the placeholders.
SELECT transaction_id, date, coalesce(merchant, 'Unknown Merchant') AS merchant,
       coalesce(category, 'Uncategorized') AS category, amount, currency, status,
       account_id, fee_amount, batch_date, file_name, line_no
FROM txn_raw
