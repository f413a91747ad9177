SELECT campaign_id,
    row_number() OVER (PARTITION BY campaign_id ORDER BY sum(net) DESC, customer_id)::INTEGER AS customer_rank,
    customer_id, count(DISTINCT transaction_id) AS transactions, sum(net)::DOUBLE AS net_revenue
FROM sales WHERE campaign_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY campaign_id, customer_id
QUALIFY customer_rank <= 10
