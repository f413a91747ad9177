WITH members AS (
    SELECT p.*, {
        all_channels: c, channel: if(c, NULL, channel), all_segments: s, target_segment: if(s, NULL, target_segment)
    } AS choice
    FROM valid_performance p, (VALUES (true, true), (true, false), (false, true), (false, false)) v(c, s)
),
totals AS (
    SELECT choice, coalesce(sum(budget::DECIMAL(18, 2)), 0)::DOUBLE AS budget, sum(customers_sent)::BIGINT AS sends,
        sum(customers_converted)::BIGINT AS conversions, sum(net_revenue::DECIMAL(18, 2))::DOUBLE AS net_revenue
    FROM members GROUP BY 1
),
buyers AS (
    SELECT choice, count(DISTINCT customer_id) AS purchasing_customers
    FROM members LEFT JOIN sales USING (campaign_id) GROUP BY 1
)
SELECT unnest(choice), budget, sends AS customers_sent, conversions AS customers_converted, purchasing_customers,
    net_revenue, conversions / nullif(sends, 0) AS conversion_rate, net_revenue / nullif(budget, 0) AS roas
FROM totals JOIN buyers USING (choice)
