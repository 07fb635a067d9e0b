-- Revenue and lines at product, month, year and grand-total level.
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
), counted AS (SELECT * FROM t WHERE total IS NOT NULL AND date_value IS NOT NULL AND product_key IS NOT NULL)
SELECT 'product' AS level, year, month, product_key AS product, sum(total) AS revenue, CAST(count(*) AS BIGINT) AS lines FROM counted GROUP BY 2, 3, 4
UNION ALL SELECT 'month', year, month, NULL, sum(total), CAST(count(*) AS BIGINT) FROM counted GROUP BY 2, 3
UNION ALL SELECT 'year', year, NULL, NULL, sum(total), CAST(count(*) AS BIGINT) FROM counted GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, NULL, sum(total), CAST(count(*) AS BIGINT) FROM counted
