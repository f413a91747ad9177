WITH responses AS (
    SELECT customer_id, count(*) AS sends, count(*) FILTER (converted) AS conversions FROM campaign_events GROUP BY 1
),
purchases AS (
    SELECT customer_id, count(DISTINCT transaction_id) AS orders, sum(discount_amount::DECIMAL(18, 2)) AS discount,
        sum(net) AS net
    FROM sales GROUP BY 1
)
SELECT customer_segment, loyalty_member, count(*) AS customer_count, count(orders) AS buyers,
    count(*) FILTER (orders >= 2) AS repeat_buyers, sum(conversions) / sum(sends) AS conversion_rate,
    coalesce(sum(discount), 0)::DOUBLE AS discount_total, coalesce(sum(net), 0)::DOUBLE AS net_revenue,
    net_revenue / customer_count AS revenue_per_customer
FROM valid_customers LEFT JOIN responses USING (customer_id) LEFT JOIN purchases USING (customer_id)
GROUP BY 1, 2
