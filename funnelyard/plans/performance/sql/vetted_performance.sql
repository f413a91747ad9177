WITH vetted AS (
    SELECT campaign_id, count(transaction_id) AS orders, count(DISTINCT customer_id) AS buyers,
        coalesce(sum(net_amount::DECIMAL(18, 2)), 0)::DOUBLE AS revenue, count(net_amount) AS amounts
    FROM valid_campaigns LEFT JOIN valid_transactions USING (campaign_id) GROUP BY 1
)
SELECT p.* REPLACE (
    orders AS transactions, buyers AS purchasing_customers, revenue AS net_revenue,
    revenue / greatest(amounts, 1) AS average_order_value, revenue / nullif(budget, 0) AS roas
)
FROM valid_performance p JOIN vetted USING (campaign_id)
