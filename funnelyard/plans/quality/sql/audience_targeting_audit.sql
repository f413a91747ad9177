SELECT c.campaign_id,
    count(*) FILTER (customer_segment = target_segment) AS on_target,
    count(*) FILTER (customer_segment <> target_segment) AS off_target,
    count(e.campaign_id) - on_target - off_target AS unclassified,
    avg((converted IS TRUE)::INT) FILTER (customer_segment = target_segment) AS on_target_conversion_rate,
    avg((converted IS TRUE)::INT) FILTER (customer_segment <> target_segment) AS off_target_conversion_rate
FROM valid_campaigns c LEFT JOIN campaign_events e USING (campaign_id) LEFT JOIN valid_customers USING (customer_id)
GROUP BY 1
