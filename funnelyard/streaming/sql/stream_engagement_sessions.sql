WITH marked AS (
    SELECT *, occurred_at > lag(occurred_at) OVER (PARTITION BY customer_id ORDER BY occurred_at) + INTERVAL 30 MINUTE
        AS after_gap
    FROM timely_touches WHERE customer_id IS NOT NULL AND stage IN ('opened', 'clicked', 'converted')
)
SELECT customer_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end, count(*) AS touches,
    count(DISTINCT campaign_id) AS campaign_count, bool_or(stage = 'converted') AS converted
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY occurred_at) AS nth FROM marked)
GROUP BY customer_id, nth
