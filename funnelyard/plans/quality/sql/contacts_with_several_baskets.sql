SELECT campaign_id, customer_id, count(*) AS row_count FROM checkouts GROUP BY 1, 2 HAVING row_count > 1
