-- Staged rows as the fact table stores them; blank merchant or category as null.
SELECT transaction_id, date,
       CASE WHEN trim(merchant, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '' THEN NULL ELSE merchant END AS merchant,
       CASE WHEN trim(category, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '' THEN NULL ELSE category END AS category,
       amount, currency, status, account_id, fee_amount, net_amount, is_large_transaction,
       transaction_year, transaction_month, transaction_quarter, processed_at
FROM txn_staged
