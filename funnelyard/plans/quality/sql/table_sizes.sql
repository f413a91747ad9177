SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'campaigns', count(*) FROM campaigns
UNION ALL SELECT 'campaign_events', count(*) FROM campaign_events
UNION ALL SELECT 'campaign_transactions', count(*) FROM campaign_transactions
UNION ALL SELECT 'checkouts', count(*) FROM checkouts
UNION ALL SELECT 'touch_log', count(*) FROM touch_log
UNION ALL SELECT 'customer_updates', count(*) FROM customer_updates
UNION ALL SELECT 'transaction_corrections', count(*) FROM transaction_corrections
UNION ALL SELECT 'feed_lines', count(*) FROM feed_lines
UNION ALL SELECT 'raw_files', count(*) FROM raw_files
UNION ALL SELECT 'campaign_holdouts', count(*) FROM campaign_holdouts
UNION ALL SELECT 'partner_files', count(*) FROM partner_files
