SELECT 'campaign_events' AS fact_table, 'customer_id' AS key_column, *
FROM (SELECT customer_id AS key_value FROM campaign_events EXCEPT SELECT customer_id FROM customers)
UNION ALL SELECT 'campaign_events', 'campaign_id', *
FROM (SELECT campaign_id FROM campaign_events EXCEPT SELECT campaign_id FROM campaigns)
UNION ALL SELECT 'campaign_transactions', 'customer_id', *
FROM (SELECT customer_id FROM campaign_transactions EXCEPT SELECT customer_id FROM customers)
UNION ALL SELECT 'campaign_transactions', 'campaign_id', *
FROM (SELECT campaign_id FROM campaign_transactions EXCEPT SELECT campaign_id FROM campaigns)
