SELECT campaign_id, customer_id, if(clicked, 'clicked', 'opened') AS last_stage,
    channel, customer_segment, loyalty_member
FROM contact_flags
JOIN valid_campaigns USING (campaign_id)
JOIN valid_customers USING (customer_id)
ANTI JOIN campaign_transactions USING (campaign_id, customer_id)
WHERE (opened OR clicked) AND NOT converted
