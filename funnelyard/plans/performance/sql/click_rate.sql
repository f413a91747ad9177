SELECT campaign_id, customers_clicked, customers_opened, click_rate FROM valid_performance
