SELECT k.touch_id, k.campaign_id, k.customer_id, k.occurred_at AS clicked_at, min(v.occurred_at) AS converted_at,
    converted_at IS NULL AS abandoned
FROM timely_touches k
LEFT JOIN timely_touches v ON v.stage = 'converted' AND v.campaign_id = k.campaign_id AND v.customer_id = k.customer_id
    AND v.occurred_at BETWEEN k.occurred_at AND k.occurred_at + INTERVAL 24 HOUR
WHERE k.stage = 'clicked' AND k.campaign_id IS NOT NULL AND k.customer_id IS NOT NULL
GROUP BY 1, 2, 3, 4
