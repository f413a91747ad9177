SELECT campaign_id, customer_id,
    min(occurred_at) FILTER (stage = 'sent') AS sent_at, min(occurred_at) FILTER (stage = 'opened') AS opened_at,
    min(occurred_at) FILTER (stage = 'clicked') AS clicked_at,
    min(occurred_at) FILTER (stage = 'converted') AS converted_at,
    CASE WHEN sent_at IS NULL THEN 0 WHEN opened_at IS NULL THEN 1 WHEN clicked_at IS NULL THEN 2
        WHEN converted_at IS NULL THEN 3 ELSE 4 END AS funnel_depth
FROM touch_log WHERE campaign_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1, 2 HAVING coalesce(sent_at, opened_at, clicked_at, converted_at) IS NOT NULL
