-- Per stored category: count, volume, half-up average, fees, net volume, share.
SELECT category, transaction_count, total_volume,
       CAST(((2 * abs(cents) + transaction_count) // (2 * transaction_count)) * sign(cents)
            AS DECIMAL(38,0)) * 0.01 AS avg_transaction,
       total_fees, net_volume,
       CAST(((2 * abs(10000 * cents) + abs(whole)) // (2 * abs(whole))) * sign(cents) * sign(whole)
            AS DECIMAL(38,0)) * 0.01 AS volume_pct
FROM (
    SELECT *, CAST(sum(cents) OVER () AS HUGEINT) AS whole
    FROM (
        SELECT category, count(*) AS transaction_count,
               CAST(sum(amount) AS DECIMAL(38,2)) AS total_volume,
               CAST(sum(fee_amount) AS DECIMAL(38,2)) AS total_fees,
               CAST(sum(net_amount) AS DECIMAL(38,2)) AS net_volume,
               CAST(sum(amount) * 100 AS HUGEINT) AS cents
        FROM fact_txn
        GROUP BY category
    )
)
ORDER BY total_volume DESC, category
