SELECT campaign_id, channel, target_segment, customers_sent, customers_converted, net_revenue, conversion_rate, roas,
    net_revenue / nullif(sum(net_revenue::DECIMAL(18, 2)) OVER (), 0)::DOUBLE AS revenue_share,
    rank() OVER (ORDER BY net_revenue DESC)::INTEGER AS revenue_rank
FROM valid_performance
WHERE channel IN ('Email', 'SMS') AND target_segment IN ('Active', 'High Value')
