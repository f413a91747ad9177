SELECT campaign_id, campaign_name,
    conversion_rate, conversion_target, conversion_rate - conversion_target AS conversion_gap,
    roas, roas_target, roas - roas_target AS roas_gap
FROM valid_performance
