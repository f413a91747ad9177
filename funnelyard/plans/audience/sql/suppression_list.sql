WITH timed AS (
    SELECT customer_id, stage, coalesce(occurred_at, received_at) AS moment FROM touch_log WHERE customer_id IS NOT NULL
)
SELECT customer_id, stage AS reason, min(moment) AS since FROM timed WHERE stage = 'unsubscribed' GROUP BY ALL
UNION ALL
SELECT customer_id, stage, min(moment) FROM timed b
WHERE stage = 'bounced' AND NOT EXISTS (
    FROM timed t
    WHERE t.customer_id = b.customer_id
        AND (t.stage = 'unsubscribed' OR (t.stage IN ('opened', 'clicked', 'converted') AND t.moment > b.moment))
)
GROUP BY ALL
