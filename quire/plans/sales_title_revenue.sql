-- Orders, units and revenue per title key.
WITH k AS (SELECT nullif(trim(regexp_replace(lower(book_title), '[\t\n\x{0B}\f\r \x{85}\p{Z}]+', ' ', 'g')), '') AS title, quantity, price FROM book_orders)
SELECT title, CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum(quantity * price), 0.0) AS revenue
FROM k WHERE title IS NOT NULL GROUP BY title
