SELECT customer_id, clicks, clicks / sum(clicks) OVER () AS click_share,
    pow(1 - sum(least(clicks, conversions)) OVER () / sum(clicks) OVER (), clicks) AS chance
FROM (
    SELECT customer_id, count(DISTINCT touch_id) FILTER (stage = 'clicked') AS clicks,
        count(DISTINCT touch_id) FILTER (stage = 'converted') AS conversions
    FROM touch_log WHERE customer_id IS NOT NULL GROUP BY 1
)
QUALIFY conversions = 0 AND chance < 1e-6
