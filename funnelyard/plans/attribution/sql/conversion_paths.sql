WITH numbered AS (
    SELECT *, count(*) FILTER (stage = 'converted')
        OVER (PARTITION BY customer_id ORDER BY occurred_at DESC, touch_id DESC) AS journey
    FROM (SELECT DISTINCT * FROM touch_log WHERE customer_id IS NOT NULL AND occurred_at IS NOT NULL)
),
journeys AS (
    SELECT customer_id, list(channel ORDER BY occurred_at, touch_id) AS channels
    FROM numbered JOIN valid_campaigns USING (campaign_id)
    WHERE stage = 'clicked' AND channel IS NOT NULL AND journey > 0 GROUP BY customer_id, journey
)
SELECT array_to_string([c FOR c, i IN channels IF i = 1 OR c <> channels[i - 1]], ' > ') AS channel_path,
    count(*) AS conversions, count(DISTINCT customer_id) AS customer_count, avg(len(channels)) AS mean_clicks
FROM journeys GROUP BY 1
