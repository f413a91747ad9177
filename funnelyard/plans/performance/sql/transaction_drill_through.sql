SELECT t.*, campaign_name, channel, customer_segment, loyalty_member,
    CASE WHEN f.converted THEN 'converted' WHEN f.clicked THEN 'clicked' WHEN f.opened THEN 'opened'
        WHEN NOT f.opened THEN 'sent' END AS furthest_stage,
    revenue AS campaign_revenue
FROM dated_transactions t
LEFT JOIN valid_campaigns USING (campaign_id)
LEFT JOIN valid_customers USING (customer_id)
LEFT JOIN contact_flags f USING (campaign_id, customer_id)
LEFT JOIN sale_totals USING (campaign_id)
