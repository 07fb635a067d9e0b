-- Row-level changes between consecutive snapshots.
WITH d AS (SELECT DISTINCT snapshot, order_id, book_title, quantity, price FROM order_snapshots),
s AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS previous FROM (SELECT DISTINCT snapshot FROM order_snapshots)),
n AS (SELECT d.*, s.previous FROM d JOIN s USING (snapshot) WHERE s.previous IS NOT NULL),
o AS (SELECT s.snapshot AS next_snapshot, d.* FROM d JOIN s ON d.snapshot = s.previous),
j AS (SELECT coalesce(n.snapshot, o.next_snapshot) AS snapshot, coalesce(n.order_id, o.order_id) AS order_id,
             n.order_id IS NOT NULL AS in_new, o.order_id IS NOT NULL AS in_old,
             n.book_title AS nt, n.quantity AS nq, n.price AS np, o.book_title AS ot, o.quantity AS oq, o.price AS op
      FROM n FULL OUTER JOIN o ON n.snapshot = o.next_snapshot AND n.order_id = o.order_id),
c AS (SELECT *, CASE WHEN NOT in_old THEN 'insert' WHEN NOT in_new THEN 'delete'
                     WHEN nt IS DISTINCT FROM ot OR nq IS DISTINCT FROM oq OR np IS DISTINCT FROM op THEN 'update' END AS change FROM j)
SELECT snapshot, order_id, change,
       CASE WHEN change = 'delete' THEN ot ELSE nt END AS book_title,
       CASE WHEN change = 'delete' THEN oq ELSE nq END AS quantity,
       CASE WHEN change = 'delete' THEN op ELSE np END AS price
FROM c WHERE change IS NOT NULL
