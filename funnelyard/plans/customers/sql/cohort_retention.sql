WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month
        FROM sales WHERE customer_id IS NOT NULL GROUP BY 1
    )
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(net)::DOUBLE AS net_revenue
FROM sales JOIN cohorts USING (customer_id) WHERE transaction_date IS NOT NULL
GROUP BY 1, 2, 3
