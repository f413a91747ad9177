SELECT dataset, per_campaign * n + overall AS row_count, if(has_revenue, revenue, NULL) AS net_revenue,
    if(has_sends, sends, NULL) AS customers_sent
FROM (
    SELECT count(*) AS n, coalesce(sum(net_revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
        coalesce(sum(customers_sent), 0)::BIGINT AS sends
    FROM valid_performance
), (
    VALUES ('kpi_summary', 0, 1, true, true), ('revenue_ranking', 1, 0, true, false),
        ('roas_vs_target', 1, 0, true, false),
        ('funnel_progression', 4, 4, false, true), ('target_performance', 1, 0, false, false)
) v(dataset, per_campaign, overall, has_revenue, has_sends)
