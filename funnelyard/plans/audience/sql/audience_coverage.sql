SELECT c.campaign_id, target_segment, count(u.customer_id) AS eligible, least(eligible, 120) AS capped_size,
    count(f.customer_id) AS reached, eligible - reached AS unreached, reached / nullif(eligible, 0) AS coverage
FROM valid_campaigns c
LEFT JOIN valid_customers u ON customer_segment = target_segment
LEFT JOIN contact_flags f ON f.campaign_id = c.campaign_id AND f.customer_id = u.customer_id
GROUP BY 1, 2
