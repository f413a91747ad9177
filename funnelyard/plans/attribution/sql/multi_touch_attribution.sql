SELECT campaign_id, sum(if(nth = 1, net_amount, 0)::DECIMAL(18, 2))::DOUBLE AS first_touch_revenue,
    sum(if(nth = touches, net_amount, 0)::DECIMAL(18, 2))::DOUBLE AS last_touch_revenue,
    sum(net_amount / touches) AS linear_revenue, sum(net_amount * decay / all_decay) AS time_decay_revenue
FROM (
    SELECT c.campaign_id, net_amount, coalesce(pow(0.5, (transaction_date - occurred_at::DATE) / 7), 1) AS decay,
        row_number() OVER (PARTITION BY transaction_id ORDER BY occurred_at, touch_id) AS nth,
        count(*) OVER (PARTITION BY transaction_id) AS touches,
        sum(decay) OVER (PARTITION BY transaction_id) AS all_decay
    FROM valid_transactions t
    LEFT JOIN (SELECT DISTINCT * FROM touch_log WHERE stage = 'clicked' AND campaign_id IS NOT NULL) c
        ON c.customer_id = t.customer_id AND occurred_at::DATE BETWEEN transaction_date - 90 AND transaction_date
    WHERE net_amount IS NOT NULL
)
GROUP BY 1
