SELECT received_at::DATE AS received_day, count(DISTINCT touch_id) AS touches, count(*) - touches AS redeliveries,
    count(DISTINCT touch_id) FILTER (delay IS NULL) AS undated,
    count(DISTINCT touch_id) FILTER (delay < 0) AS clock_ahead,
    count(DISTINCT touch_id) FILTER (delay BETWEEN 0 AND 3600) AS within_hour,
    count(DISTINCT touch_id) FILTER (delay > 3600 AND delay <= 86400) AS within_day,
    count(DISTINCT touch_id) FILTER (delay > 86400) AS over_day,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(occurred_at)) / 1e6 AS delay FROM touch_log)
GROUP BY 1
