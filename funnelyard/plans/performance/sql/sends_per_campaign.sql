SELECT campaign_id, sends AS customers_sent FROM event_counts
