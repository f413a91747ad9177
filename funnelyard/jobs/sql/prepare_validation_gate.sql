SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS published
FROM (
    SELECT 'customer_id_unique' AS check_name, count(*) - count(DISTINCT [customer_id]) AS violations FROM customers
    UNION ALL SELECT 'campaign_id_unique', count(*) - count(DISTINCT [campaign_id]) FROM campaigns
    UNION ALL SELECT 'transaction_id_unique', count(*) - count(DISTINCT [transaction_id]) FROM campaign_transactions
    UNION ALL SELECT 'event_pair_unique', count(*) - count(DISTINCT [campaign_id, customer_id]) FROM campaign_events
    UNION ALL SELECT 'event_customer_known', count(*) FROM campaign_events ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'event_campaign_known', count(*) FROM campaign_events ANTI JOIN campaigns USING (campaign_id)
)
