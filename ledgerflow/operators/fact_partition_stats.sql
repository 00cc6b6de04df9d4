-- Per stored year and month: rows, volume, date range and distinct non-null ids.
SELECT transaction_year, transaction_month, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_volume,
       min(date) AS min_date, max(date) AS max_date,
       count(DISTINCT transaction_id) AS distinct_ids
FROM fact_txn
GROUP BY transaction_year, transaction_month
ORDER BY transaction_year NULLS FIRST, transaction_month NULLS FIRST
