-- Per stamp: distinct rows and whether it equals the previous stamp.
WITH d AS (SELECT DISTINCT snapshot, order_id, book_title, quantity, price FROM order_snapshots),
s AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS previous FROM (SELECT DISTINCT snapshot FROM order_snapshots)),
cnt AS (SELECT snapshot, count(*) AS rows FROM d GROUP BY 1)
SELECT s.snapshot, CAST(cnt.rows AS BIGINT) AS rows,
       s.previous IS NOT NULL AND NOT EXISTS (
         (SELECT order_id, book_title, quantity, price FROM d WHERE d.snapshot = s.snapshot
          EXCEPT SELECT order_id, book_title, quantity, price FROM d WHERE d.snapshot = s.previous)
         UNION ALL
         (SELECT order_id, book_title, quantity, price FROM d WHERE d.snapshot = s.previous
          EXCEPT SELECT order_id, book_title, quantity, price FROM d WHERE d.snapshot = s.snapshot)) AS same_as_previous
FROM s JOIN cnt USING (snapshot)
