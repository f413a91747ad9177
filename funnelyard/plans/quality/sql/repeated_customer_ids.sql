SELECT customer_id, count(*) AS row_count FROM customers GROUP BY 1 HAVING row_count > 1
