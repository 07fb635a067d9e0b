-- One row per distinct file line.
SELECT DISTINCT txn_id, product, price, quantity, date, source_file, line_no, landed_at FROM txn_input
