SELECT * REPLACE (
    round_even(average_order_value * 100, 0) / 100 AS average_order_value,
    round_even(cost_per_conversion * 100, 0) / 100 AS cost_per_conversion,
    round_even(open_rate * 10000, 0) / 10000 AS open_rate,
    round_even(click_rate * 10000, 0) / 10000 AS click_rate,
    round_even(conversion_rate * 10000, 0) / 10000 AS conversion_rate,
    round_even(click_to_conversion_rate * 10000, 0) / 10000 AS click_to_conversion_rate,
    round_even(roas * 10000, 0) / 10000 AS roas
)
FROM plan_performance
