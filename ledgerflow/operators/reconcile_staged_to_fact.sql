-- Per staged run date: ids by their latest staged row, those not loaded, and loaded rows that differ.
WITH latest AS (
    SELECT * REPLACE (nullif(merchant, '') AS merchant, nullif(category, '') AS category)
    FROM txn_staged
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY stage_seq DESC) = 1
),
matched AS (
    SELECT l.batch_date, l.stage_seq, f.amount IS NOT NULL AS found,
           (l.date, l.merchant, l.category, l.amount, l.currency, l.status, l.account_id, l.fee_amount,
            l.net_amount, l.is_large_transaction, l.transaction_year, l.transaction_month,
            l.transaction_quarter, l.processed_at)
           IS DISTINCT FROM
           (f.date, f.merchant, f.category, f.amount, f.currency, f.status, f.account_id, f.fee_amount,
            f.net_amount, f.is_large_transaction, f.transaction_year, f.transaction_month,
            f.transaction_quarter, f.processed_at) AS differs
    FROM latest l LEFT JOIN fact_loaded f ON l.transaction_id IS NOT DISTINCT FROM f.transaction_id
)
SELECT d.batch_date, count(DISTINCT m.stage_seq) AS staged_ids,
       count(*) FILTER (WHERE m.stage_seq IS NOT NULL AND NOT m.found) AS missing_ids,
       count(*) FILTER (WHERE m.found AND m.differs) AS changed_rows
FROM (SELECT DISTINCT batch_date FROM txn_staged) d LEFT JOIN matched m USING (batch_date)
GROUP BY d.batch_date
