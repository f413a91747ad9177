SELECT campaign_id, customers_opened, customers_sent, open_rate FROM valid_performance
