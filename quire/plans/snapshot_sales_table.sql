-- The order table as one snapshot (stamp column compared apart).
SELECT order_id, book_title, quantity, price FROM book_orders
