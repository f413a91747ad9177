WITH earliest AS (
    SELECT campaign_id, customer_id, stage, list_position(['sent', 'opened', 'clicked', 'converted'], stage) AS nth,
        epoch_us(min(occurred_at)) AS micros
    FROM touch_log GROUP BY 1, 2, 3
),
delays AS (
    SELECT campaign_id, b.stage, b.micros - a.micros AS delay
    FROM earliest a JOIN earliest b USING (campaign_id, customer_id) WHERE b.nth = a.nth + 1 AND delay >= 0
)
SELECT campaign_id, stage, count(*) AS contacts, avg(delay) / 1e6 AS mean_seconds,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] / 1e6 AS median_seconds,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] / 1e6 AS p90_seconds
FROM delays GROUP BY 1, 2
