SELECT date_trunc('hour', occurred_at) AS hour_start, channel,
    count(*) FILTER (stage = 'sent') AS sent, count(*) FILTER (stage = 'opened') AS opened,
    count(*) FILTER (stage = 'clicked') AS clicked, count(*) FILTER (stage = 'converted') AS converted
FROM timely_touches LEFT JOIN valid_campaigns USING (campaign_id)
GROUP BY 1, 2 HAVING sent + opened + clicked + converted > 0
