SELECT campaign_id, customers_sent, conversion_rate,
    if(p = 0, 0, centre - reach) AS rate_low, if(p = 1, 1, centre + reach) AS rate_high, conversion_target,
    CASE
        WHEN p IS NULL OR conversion_target IS NULL THEN NULL
        WHEN rate_low > conversion_target THEN 'above'
        WHEN rate_high < conversion_target THEN 'below'
        ELSE 'undecided'
    END AS verdict
FROM (
    SELECT *, conversion_rate AS p, nullif(customers_sent, 0) AS n, 1.959963984540054::DOUBLE AS z,
        (p + z * z / 2 / n) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / 4 / n / n) / (1 + z * z / n) AS reach
    FROM valid_performance
)
