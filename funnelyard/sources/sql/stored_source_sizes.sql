SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'campaigns', count(*) FROM campaigns
UNION ALL SELECT 'campaign_events', count(*) FROM campaign_events
UNION ALL SELECT 'campaign_transactions', count(*) FROM campaign_transactions
