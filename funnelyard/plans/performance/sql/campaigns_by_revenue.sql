SELECT campaign_id, net_revenue FROM valid_performance ORDER BY net_revenue DESC, campaign_id
