SELECT campaign_id, net_revenue, budget, roas FROM valid_performance
