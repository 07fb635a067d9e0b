-- Transaction ids delivered with differing content.
SELECT txn_id, CAST(count(DISTINCT (product, price, quantity, date)) AS BIGINT) AS versions,
       CAST(count(DISTINCT (source_file, line_no)) AS BIGINT) AS lines,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM txn_input GROUP BY txn_id HAVING count(DISTINCT (product, price, quantity, date)) >= 2
