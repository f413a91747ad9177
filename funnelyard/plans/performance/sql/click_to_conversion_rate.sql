SELECT campaign_id, customers_converted, customers_clicked, click_to_conversion_rate FROM valid_performance
