SELECT channel, campaign_id, customers_sent, opens::DOUBLE AS planned_opened_rate,
    clicks::DOUBLE AS planned_clicked_rate, conversions::DOUBLE AS planned_converted_rate
FROM valid_performance
LEFT JOIN (
    VALUES ('Email', 0.60, 0.35, 0.45), ('Paid Social', 0.75, 0.18, 0.18), ('SMS', 0.80, 0.30, 0.35),
        ('Push', 0.70, 0.28, 0.38), ('Paid Search', 0.70, 0.25, 0.24)
) planning_rates(channel, opens, clicks, conversions) USING (channel)
