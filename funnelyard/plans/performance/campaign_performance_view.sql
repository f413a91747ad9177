-- Campaign performance for SQL users: the same rows as campaigns.campaign_performance gives.
-- The names in braces are filled in with the tables that the view is published over, and with DISTINCT
-- unless their transaction ids are known to be unique.
-- Each fact is reduced to one row per campaign before it meets the plan, and money is summed in cents.
SELECT
    *,
    try_divide(customers_opened, customers_sent) AS open_rate,
    try_divide(customers_clicked, customers_opened) AS click_rate,
    try_divide(customers_converted, customers_sent) AS conversion_rate,
    try_divide(customers_converted, customers_clicked) AS click_to_conversion_rate,
    try_divide(net_revenue, budget) AS roas,
    try_divide(budget, customers_converted) AS cost_per_conversion
FROM (
    SELECT
        campaign_id, campaign_name, channel, target_segment, start_date, end_date,
        budget, conversion_target, roas_target,
        zeroifnull(sends) AS customers_sent,
        zeroifnull(opens) AS customers_opened,
        zeroifnull(clicks) AS customers_clicked,
        zeroifnull(conversions) AS customers_converted,
        zeroifnull(orders) AS transactions,
        zeroifnull(buyers) AS purchasing_customers,
        zeroifnull(cents) / 100D AS net_revenue,
        zeroifnull(try_divide(cents / 100D, amounts)) AS average_order_value
    FROM {campaigns}
    LEFT JOIN (
        SELECT campaign_id, count(*) AS sends, count_if(opened) AS opens, count_if(clicked) AS clicks,
            count_if(converted) AS conversions
        FROM {campaign_events}
        GROUP BY ALL
    ) USING (campaign_id)
    LEFT JOIN (
        SELECT campaign_id, count({quantifier} transaction_id) AS orders, count(DISTINCT customer_id) AS buyers,
            sum(bigint(rint(net_amount * 100D))) AS cents, count(net_amount) AS amounts
        FROM {transactions}
        GROUP BY ALL
    ) USING (campaign_id)
)
