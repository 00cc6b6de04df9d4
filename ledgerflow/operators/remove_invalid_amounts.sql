-- Raw rows with a positive amount.
SELECT * FROM txn_raw WHERE amount > 0
