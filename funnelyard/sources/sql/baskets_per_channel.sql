SELECT channel, count(*) AS baskets, count(*) FILTER (converted) AS paid_baskets
FROM checkouts JOIN valid_campaigns USING (campaign_id) GROUP BY 1
