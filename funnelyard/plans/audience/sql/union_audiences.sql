SELECT 'export' AS origin, customer_id, campaign_id, sent, NULL::TIMESTAMP AS sent_at FROM campaign_events
UNION ALL SELECT 'log', customer_id, campaign_id, true, occurred_at FROM touch_log WHERE stage = 'sent'
