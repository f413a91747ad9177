SELECT *, NOT EXISTS (FROM customers u WHERE u.customer_id = e.customer_id) AS unknown_customer,
    NOT EXISTS (FROM campaigns c WHERE c.campaign_id = e.campaign_id) AS unknown_campaign
FROM campaign_events e
WHERE (customer_id IN (SELECT customer_id FROM customers) AND campaign_id IN (SELECT campaign_id FROM campaigns))
    IS NOT TRUE
