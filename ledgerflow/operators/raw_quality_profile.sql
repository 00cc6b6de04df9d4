-- Per run date: rows, ids, repeats, null columns and non-positive amounts.
WITH counts AS (
    SELECT batch_date, count(*) AS row_count,
           count(DISTINCT transaction_id) AS distinct_ids,
           count(*) FILTER (WHERE transaction_id IS NULL) AS null_ids,
           count(*) FILTER (WHERE merchant IS NULL) AS null_merchant,
           count(*) FILTER (WHERE category IS NULL) AS null_category,
           count(*) FILTER (WHERE amount IS NULL) AS null_amount,
           count(*) FILTER (WHERE amount <= 0) AS nonpositive_amount,
           count(*) FILTER (WHERE date IS NULL) AS null_date
    FROM txn_raw
    GROUP BY batch_date
),
whole_rows AS (
    SELECT batch_date, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM txn_raw)
    GROUP BY batch_date
)
SELECT c.batch_date, row_count, distinct_ids, null_ids,
       row_count - null_ids - distinct_ids AS repeated_id_rows,
       row_count - distinct_rows AS exact_repeat_rows,
       null_merchant, null_category, null_amount, nonpositive_amount, null_date
FROM counts c JOIN whole_rows w ON c.batch_date = w.batch_date
