SELECT *,
    coalesce(net_revenue / nullif((SELECT count(net_amount) FROM sales JOIN valid_campaigns USING (campaign_id)), 0), 0)
        AS average_order_value,
    customers_opened / nullif(customers_sent, 0) AS open_rate,
    customers_clicked / nullif(customers_opened, 0) AS click_rate,
    customers_converted / nullif(customers_sent, 0) AS conversion_rate,
    customers_converted / nullif(customers_clicked, 0) AS click_to_conversion_rate,
    net_revenue / nullif(budget, 0) AS roas,
    budget / nullif(customers_converted, 0) AS cost_per_conversion
FROM (
    SELECT count(*) AS campaign_count,
        coalesce(sum(budget::DECIMAL(18, 2)), 0)::DOUBLE AS budget,
        coalesce(sum(COLUMNS('^customers_|^transactions$')), 0)::BIGINT,
        coalesce(sum(net_revenue::DECIMAL(18, 2)), 0)::DOUBLE AS net_revenue
    FROM valid_performance
)
