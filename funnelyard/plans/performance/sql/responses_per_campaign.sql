SELECT campaign_id, opens AS customers_opened, clicks AS customers_clicked, conversions AS customers_converted
FROM event_counts
