-- Per staged run date: repeats, null ids, rows dated other days, ids already loaded.
WITH counts AS (
    SELECT batch_date, count(*) AS row_count,
           count(DISTINCT transaction_id) AS distinct_ids,
           count(*) FILTER (WHERE transaction_id IS NULL) AS null_ids,
           count(*) FILTER (WHERE date IS NOT NULL AND date <> batch_date) AS other_date_rows,
           count(*) FILTER (WHERE date IS NULL) AS null_date_rows
    FROM txn_staged
    GROUP BY batch_date
),
loaded AS (
    SELECT batch_date, count(*) AS ids_in_fact
    FROM (SELECT DISTINCT batch_date, transaction_id FROM txn_staged
          WHERE transaction_id IS NOT NULL) s
    WHERE transaction_id IN (SELECT transaction_id FROM fact_txn WHERE transaction_id IS NOT NULL)
    GROUP BY batch_date
)
SELECT c.batch_date, row_count, distinct_ids, row_count - null_ids - distinct_ids AS repeated_id_rows,
       null_ids, other_date_rows, null_date_rows, coalesce(ids_in_fact, 0) AS ids_in_fact
FROM counts c LEFT JOIN loaded l ON c.batch_date = l.batch_date
