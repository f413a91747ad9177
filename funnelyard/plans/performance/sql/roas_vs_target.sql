SELECT campaign_id, campaign_name, budget, net_revenue, roas, roas_target,
    roas - roas_target AS roas_gap, roas / nullif(roas_target, 0) AS attainment,
    if(roas IS NULL, NULL, (SELECT 1 + count(*) FROM valid_performance o WHERE o.roas > p.roas))::INTEGER AS roas_rank
FROM valid_performance p
