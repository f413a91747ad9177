WITH kept_events AS (
    FROM (SELECT DISTINCT * FROM campaign_events SEMI JOIN valid_customers USING (customer_id))
    QUALIFY count(*) OVER (PARTITION BY campaign_id, customer_id) = 1
),
kept_counts AS (
    SELECT campaign_id, count(customer_id) AS sends, count(nullif(opened, false)) AS opens,
        count(nullif(clicked, false)) AS clicks, count(nullif(converted, false)) AS conversions
    FROM valid_campaigns LEFT JOIN kept_events USING (campaign_id) GROUP BY 1
),
kept_sales AS (
    SELECT campaign_id, count(transaction_id) AS orders, count(DISTINCT customer_id) AS buyers,
        coalesce(sum(net_amount::DECIMAL(18, 2)), 0)::DOUBLE AS revenue, count(net_amount) AS amounts
    FROM valid_campaigns LEFT JOIN valid_transactions USING (campaign_id) GROUP BY 1
)
SELECT campaign_id, campaign_name, channel, target_segment, start_date, end_date,
    budget, conversion_target, roas_target,
    sends AS customers_sent, opens AS customers_opened, clicks AS customers_clicked, conversions AS customers_converted,
    orders AS transactions, buyers AS purchasing_customers, revenue AS net_revenue,
    round_even(revenue / greatest(amounts, 1) * 100, 0) / 100 AS average_order_value,
    round_even(opens / nullif(sends, 0) * 10000, 0) / 10000 AS open_rate,
    round_even(clicks / nullif(opens, 0) * 10000, 0) / 10000 AS click_rate,
    round_even(conversions / nullif(sends, 0) * 10000, 0) / 10000 AS conversion_rate,
    round_even(conversions / nullif(clicks, 0) * 10000, 0) / 10000 AS click_to_conversion_rate,
    round_even(revenue / nullif(budget, 0) * 10000, 0) / 10000 AS roas,
    round_even(budget / nullif(conversions, 0) * 100, 0) / 100 AS cost_per_conversion
FROM valid_campaigns JOIN kept_counts USING (campaign_id) JOIN kept_sales USING (campaign_id)
