-- The landed export read back: empty texts as null.
SELECT txn_id, nullif(product, '') AS product, nullif(price, '') AS price, quantity, nullif(date, '') AS date FROM txn_input
