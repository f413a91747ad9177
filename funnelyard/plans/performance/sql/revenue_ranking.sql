SELECT campaign_id, campaign_name, channel, target_segment, net_revenue,
    (SELECT 1 + count(*) FROM valid_performance o WHERE o.net_revenue > p.net_revenue)::INTEGER AS revenue_rank,
    net_revenue / nullif(sum(net_revenue::DECIMAL(18, 2)) OVER (), 0)::DOUBLE AS revenue_share
FROM valid_performance p
