-- Per export file data-quality counts.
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
),
lines AS (SELECT DISTINCT source_file, line_no, product, price_value, quantity, date_value, landed_at FROM t),
per_file_rows AS (SELECT source_file, count(*) AS rows, min(landed_at) AS first_landed FROM t GROUP BY 1)
SELECT p.source_file, CAST(p.rows AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS lines,
       CAST(p.rows - count(*) AS BIGINT) AS repeated,
       CAST(count(*) FILTER (WHERE product IS NULL OR regexp_replace(product, '^[\t\n\x{0B}\f\r \x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}]+$', '', 'g') = '') AS BIGINT) AS product_missing,
       CAST(count(*) FILTER (WHERE price_value IS NULL) AS BIGINT) AS price_invalid,
       CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS quantity_missing,
       CAST(count(*) FILTER (WHERE date_value IS NULL) AS BIGINT) AS date_invalid,
       CAST(count(*) FILTER (WHERE date_value IS NOT NULL AND date_diff('day', date_value, CAST(landed_at AS DATE)) > 1) AS BIGINT) AS late_lines,
       p.first_landed
FROM lines l JOIN per_file_rows p USING (source_file)
GROUP BY p.source_file, p.rows, p.first_landed
