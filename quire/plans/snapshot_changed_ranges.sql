-- Ranges of 100 order ids whose set of rows differs from the snapshot before.
WITH d AS (SELECT DISTINCT snapshot, order_id, book_title, quantity, price,
                  order_id - ((order_id % 100) + 100) % 100 AS range_start FROM order_snapshots),
s AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS previous FROM (SELECT DISTINCT snapshot FROM order_snapshots)),
r AS (SELECT snapshot, range_start, count(*) AS n, list_sort(list((order_id, book_title, quantity, price))) AS held
      FROM d GROUP BY ALL),
new AS (SELECT r.* FROM r JOIN s USING (snapshot) WHERE previous IS NOT NULL),
old AS (SELECT s.snapshot, r.range_start, r.n, r.held FROM r JOIN s ON r.snapshot = s.previous)
SELECT snapshot, range_start, CAST(coalesce(old.n, 0) AS BIGINT) AS rows_before, CAST(coalesce(new.n, 0) AS BIGINT) AS rows_after
FROM new FULL JOIN old USING (snapshot, range_start)
WHERE new.held IS DISTINCT FROM old.held
