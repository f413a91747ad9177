SELECT campaign_id, timing, count(*) AS transaction_rows, sum(net)::DOUBLE AS net_revenue,
    avg(transaction_date - end_date) FILTER (timing <> 'undated') AS mean_lag_days
FROM (
    SELECT *, CASE
        WHEN transaction_date IS NULL OR start_date IS NULL OR end_date IS NULL THEN 'undated'
        WHEN transaction_date > end_date + 7 THEN 'late'
        WHEN transaction_date >= end_date THEN 'expected'
        WHEN transaction_date >= start_date THEN 'during'
        ELSE 'early' END AS timing
    FROM sales JOIN valid_campaigns USING (campaign_id)
)
GROUP BY 1, 2
