SELECT campaign_id, customer_id, loyalty_member
FROM valid_campaigns JOIN valid_customers ON customer_segment = target_segment
