-- Orders failing a rule, with sorted reasons.
WITH r AS (SELECT order_id,
  list_filter(['price_missing', 'price_not_positive', 'quantity_missing', 'quantity_not_positive', 'title_missing'],
    lambda x: (x = 'price_missing' AND price IS NULL) OR (x = 'price_not_positive' AND price <= 0)
      OR (x = 'quantity_missing' AND quantity IS NULL) OR (x = 'quantity_not_positive' AND quantity <= 0)
      OR (x = 'title_missing' AND (book_title IS NULL OR regexp_replace(book_title, '^[\t\n\x{0B}\f\r \x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}]+$', '', 'g') = ''))) AS reasons
  FROM book_orders)
SELECT * FROM r WHERE len(reasons) > 0
