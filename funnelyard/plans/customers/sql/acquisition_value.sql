WITH purchases AS (
    SELECT customer_id, net, first_value(campaign_id) OVER history AS campaign_id,
        transaction_date > first_value(transaction_date) OVER history AS is_later
    FROM sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date, sales.campaign_id NULLS FIRST)
)
SELECT campaign_id, budget, count(DISTINCT customer_id) AS new_buyers,
    count(DISTINCT customer_id) FILTER (is_later) AS returning_buyers, ifnull(sum(net), 0)::DOUBLE AS lifetime_revenue,
    budget / nullif(new_buyers, 0) AS cost_per_new_buyer, lifetime_revenue / nullif(budget, 0) AS lifetime_roas
FROM valid_campaigns LEFT JOIN purchases USING (campaign_id)
GROUP BY campaign_id, budget
