WITH responses AS (
    SELECT u.*, count(e.customer_id) AS contacts, count(*) FILTER (e.opened) AS opened,
        count(*) FILTER (e.clicked) AS clicked, count(*) FILTER (e.converted) AS converted
    FROM valid_customers u LEFT JOIN campaign_events e USING (customer_id) GROUP BY ALL
)
SELECT r.*, count(DISTINCT transaction_id) AS transactions, count(*) FILTER (status = 'Refunded') AS refund_rows,
    coalesce(sum(discount_amount::DECIMAL(18, 2)), 0)::DOUBLE AS discount_total,
    coalesce(sum(net), 0)::DOUBLE AS net_revenue,
    min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
FROM responses r LEFT JOIN sales USING (customer_id) GROUP BY ALL
