-- One row of headline figures with the top merchant by gross volume.
WITH head AS (
    SELECT count(*) AS total_records,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_volume,
           CAST(coalesce(sum(amount), 0) * 100 AS HUGEINT) AS cents,
           count(*) FILTER (WHERE is_large_transaction = 1) AS flagged_count
    FROM fact_txn
),
top AS (
    SELECT merchant AS top_merchant, CAST(sum(amount) AS DECIMAL(38,2)) AS top_merchant_volume
    FROM fact_txn
    WHERE merchant IS NOT NULL AND merchant <> 'Unknown Merchant'
    GROUP BY merchant
    ORDER BY top_merchant_volume DESC, merchant
    LIMIT 1
)
SELECT total_records, total_volume,
       CASE WHEN total_records = 0 THEN CAST(0 AS DECIMAL(38,2))
            ELSE CAST(((2 * abs(cents) + total_records) // (2 * total_records)) * sign(cents)
                      AS DECIMAL(38,0)) * 0.01 END AS avg_transaction,
       flagged_count, top_merchant, top_merchant_volume
FROM head LEFT JOIN top ON true
