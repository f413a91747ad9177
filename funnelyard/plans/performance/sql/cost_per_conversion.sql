SELECT campaign_id, budget, customers_converted, cost_per_conversion FROM valid_performance
