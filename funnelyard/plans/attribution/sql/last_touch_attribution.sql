SELECT transaction_id, t.campaign_id AS recorded_campaign_id, net_amount, touch_id, c.campaign_id AS touch_campaign_id,
    occurred_at AS touched_at, t.campaign_id = c.campaign_id AS agrees
FROM valid_transactions t
LEFT JOIN touch_log c ON c.customer_id = t.customer_id AND c.stage = 'clicked' AND c.campaign_id IS NOT NULL
    AND occurred_at::DATE BETWEEN transaction_date - 90 AND transaction_date
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY occurred_at DESC, touch_id DESC) = 1
