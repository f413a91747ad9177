SELECT campaign_id, order_value AS average_order_value FROM sale_totals
