-- Top 10 merchants by gross volume, unknown merchants left out.
SELECT merchant, transaction_count, total_volume,
       CAST(((2 * abs(cents) + transaction_count) // (2 * transaction_count)) * sign(cents)
            AS DECIMAL(38,0)) * 0.01 AS avg_transaction,
       total_fees
FROM (
    SELECT merchant, count(*) AS transaction_count,
           CAST(sum(amount) AS DECIMAL(38,2)) AS total_volume,
           CAST(sum(fee_amount) AS DECIMAL(38,2)) AS total_fees,
           CAST(sum(amount) * 100 AS HUGEINT) AS cents
    FROM fact_txn
    WHERE merchant IS NOT NULL AND merchant <> 'Unknown Merchant'
    GROUP BY merchant
)
ORDER BY total_volume DESC, merchant
LIMIT 10
