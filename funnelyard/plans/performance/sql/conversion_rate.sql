SELECT campaign_id, customers_converted, customers_sent, conversion_rate FROM valid_performance
