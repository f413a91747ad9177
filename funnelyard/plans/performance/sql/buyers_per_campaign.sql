SELECT campaign_id, orders AS transactions, buyers AS purchasing_customers FROM sale_totals
