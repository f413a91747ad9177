SELECT customer_segment, loyalty_member, count(DISTINCT customer_id) AS repeat_buyers, count(*) AS gap_count,
    avg(gap) AS mean_days,
    list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_days,
    list(gap ORDER BY gap)[(9 * count(*) + 9) // 10] AS p90_days
FROM (
    SELECT customer_id,
        (transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date))::INTEGER
            AS gap
    FROM sales
)
JOIN valid_customers USING (customer_id)
WHERE gap > 0 GROUP BY 1, 2
