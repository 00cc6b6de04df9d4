-- Latest staged row of each id against the stored rows it would replace.
WITH latest AS (
    SELECT * REPLACE (nullif(merchant, '') AS merchant, nullif(category, '') AS category) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY stage_seq DESC) AS rn FROM txn_staged
    ) WHERE rn = 1
),
compared AS (
    SELECT s.transaction_id, count(f.amount) AS replaced_rows, any_value(s.amount) - coalesce(sum(f.amount), 0) AS amount_change,
           list_filter([
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.date IS DISTINCT FROM s.date) THEN 'date' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.merchant IS DISTINCT FROM s.merchant) THEN 'merchant' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.category IS DISTINCT FROM s.category) THEN 'category' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.amount IS DISTINCT FROM s.amount) THEN 'amount' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.currency IS DISTINCT FROM s.currency) THEN 'currency' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.status IS DISTINCT FROM s.status) THEN 'status' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.account_id IS DISTINCT FROM s.account_id) THEN 'account_id' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.fee_amount IS DISTINCT FROM s.fee_amount) THEN 'fee_amount' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.net_amount IS DISTINCT FROM s.net_amount) THEN 'net_amount' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.is_large_transaction IS DISTINCT FROM s.is_large_transaction) THEN 'is_large_transaction' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.transaction_year IS DISTINCT FROM s.transaction_year) THEN 'transaction_year' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.transaction_month IS DISTINCT FROM s.transaction_month) THEN 'transaction_month' END,
               CASE WHEN bool_or(f.amount IS NOT NULL AND f.transaction_quarter IS DISTINCT FROM s.transaction_quarter) THEN 'transaction_quarter' END
           ], lambda c: c IS NOT NULL) AS changed_columns
    FROM latest s LEFT JOIN fact_txn f ON s.transaction_id IS NOT DISTINCT FROM f.transaction_id
    GROUP BY s.transaction_id
)
SELECT transaction_id,
       CASE WHEN replaced_rows = 0 THEN 'insert' WHEN replaced_rows = 1 AND len(changed_columns) = 0 THEN 'same' ELSE 'update' END AS action,
       replaced_rows, changed_columns, amount_change
FROM compared
