SELECT campaign_id, count(DISTINCT customer_id) FILTER (planned AND known) AS accepted,
    count(*) FILTER (planned AND known) - accepted AS repeated,
    count(*) FILTER (planned AND NOT known) AS unknown_customer, count(*) FILTER (NOT planned) AS unknown_campaign
FROM (
    SELECT *, (campaign_id IN (SELECT campaign_id FROM campaigns)) IS TRUE AS planned,
        (customer_id IN (SELECT customer_id FROM customers)) IS TRUE AS known
    FROM campaign_events
)
GROUP BY 1
