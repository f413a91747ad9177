SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER ())::INTEGER AS money_score
FROM (
    SELECT customer_id, max(transaction_date) AS last_purchase, count(DISTINCT transaction_id) AS transactions,
        sum(net)::DOUBLE AS net_revenue
    FROM sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1
)
