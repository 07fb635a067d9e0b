-- Revenue per month over first and over current versions of each txn_id.
WITH enriched AS (
  SELECT *,
         CASE WHEN regexp_full_match(regexp_replace(price, '^[\t\n\x{0B}\f\r \x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}]+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(price, '^[\t\n\x{0B}\f\r \x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS price_value,
         CASE WHEN regexp_matches(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
              THEN CAST(try_strptime(substr(regexp_replace(date, '^[\t\n\x{0B}\f\r \x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}]+$', '', 'g'), 1, 10), '%Y-%m-%d') AS DATE) END AS date_value,
         nullif(trim(regexp_replace(lower(product), '[\t\n\x{0B}\f\r \x{85}\p{Z}]+', ' ', 'g')), '') AS product_key
  FROM txn_input
), t AS (
  SELECT *, price_value * CAST(quantity AS DOUBLE) AS total,
         CAST(year(date_value) AS INTEGER) AS year, CAST(month(date_value) AS INTEGER) AS month
  FROM enriched
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY landed_at, source_file, line_no) AS from_first,
         row_number() OVER (PARTITION BY txn_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS from_last
  FROM t
), ids AS (
  SELECT f.txn_id, f.year AS y1, f.month AS m1, f.total AS t1, c.year AS y2, c.month AS m2, c.total AS t2,
         (f.total IS DISTINCT FROM c.total OR f.year IS DISTINCT FROM c.year OR f.month IS DISTINCT FROM c.month) AS changed
  FROM (SELECT * FROM ranked WHERE from_first = 1) f JOIN (SELECT * FROM ranked WHERE from_last = 1) c USING (txn_id)
), sides AS (
  SELECT txn_id, y1 AS year, m1 AS month, t1 AS first_total, NULL AS current_total, changed FROM ids
  UNION ALL SELECT txn_id, y2, m2, NULL, t2, changed FROM ids
)
SELECT year, month, coalesce(sum(first_total), 0.0) AS first_revenue, coalesce(sum(current_total), 0.0) AS current_revenue,
       CAST(count(DISTINCT CASE WHEN changed THEN txn_id END) AS BIGINT) AS restated
FROM sides WHERE year IS NOT NULL GROUP BY ALL
