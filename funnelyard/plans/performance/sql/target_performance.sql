SELECT campaign_id, campaign_name,
    conversion_rate, conversion_target, conversion_rate - conversion_target AS conversion_gap,
    roas, roas_target, roas - roas_target AS roas_gap,
    if(conversion_rate >= conversion_target,
        if(roas >= roas_target, 'both', 'conversion_only'),
        if(roas >= roas_target, 'roas_only', 'neither')) AS target_status
FROM valid_performance
