-- One row per report file written today: its name and its number of data rows.
SELECT 'summary' AS report,
       'transaction_summary_' || strftime(current_date, '%Y-%m-%d') || '.csv' AS file_name,
       (SELECT count(*) FROM (SELECT category FROM fact_txn GROUP BY category)) AS row_count
UNION ALL
SELECT 'merchant',
       'merchant_performance_' || strftime(current_date, '%Y-%m-%d') || '.csv',
       (SELECT least(10, count(DISTINCT merchant)) FROM fact_txn
        WHERE merchant IS NOT NULL AND merchant <> 'Unknown Merchant')
UNION ALL
SELECT 'risk',
       'risk_flagging_' || strftime(current_date, '%Y-%m-%d') || '.csv',
       (SELECT count(*) FROM fact_txn WHERE is_large_transaction = 1)
