SELECT campaign_id, revenue AS net_revenue FROM sale_totals
