-- Current order table merged from the snapshot series.
WITH d AS (SELECT DISTINCT snapshot, order_id, book_title, quantity, price FROM order_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY snapshot DESC) AS rn FROM d)
SELECT order_id, book_title, quantity, price, snapshot AS last_snapshot,
       snapshot <> (SELECT max(snapshot) FROM order_snapshots) AS deleted
FROM r WHERE rn = 1
