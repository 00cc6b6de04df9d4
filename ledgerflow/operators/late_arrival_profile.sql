-- Per run date: lines, lines with a readable ISO date, lines two or more days late, longest lag.
WITH lagged AS (
    SELECT batch_date,
           batch_date - CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                             THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS lag
    FROM txn_raw
)
SELECT batch_date, count(*) AS row_count, count(lag) AS dated_rows,
       count(*) FILTER (WHERE lag >= 2) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lagged
GROUP BY batch_date
