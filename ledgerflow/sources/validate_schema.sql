-- Per landed file: the required column names its header lacks, in required order.
WITH header_lines AS (
    SELECT file_name,
           regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS header_line
    FROM landing_lines
    WHERE line_no = 1
),
names AS (
    SELECT file_name,
           list_transform(string_split(header_line, ','),
               lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                              THEN replace(x[2:-2], '""', '"') ELSE x END) AS header
    FROM header_lines
)
SELECT file_name,
       list_filter(['transaction_id', 'date', 'merchant', 'category', 'amount', 'currency', 'status'],
                   lambda r: NOT list_contains(header, r)) AS missing,
       len(list_filter(['transaction_id', 'date', 'merchant', 'category', 'amount', 'currency', 'status'],
                   lambda r: NOT list_contains(header, r))) = 0 AS valid
FROM names
