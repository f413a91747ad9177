SELECT contact_number, count(*) AS contacts,
    count(*) FILTER (n.opened) AS opened, count(*) FILTER (n.clicked) AS clicked,
    count(*) FILTER (n.converted) AS converted, avg(n.converted::INT) AS conversion_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, campaign_id)::INTEGER AS contact_number
    FROM contact_flags JOIN valid_campaigns USING (campaign_id) WHERE start_date IS NOT NULL
) n
GROUP BY 1
