-- Per txn_id, the latest delivered version.
SELECT txn_id, product, price, quantity, date, source_file, line_no, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn FROM txn_input)
WHERE rn = 1
