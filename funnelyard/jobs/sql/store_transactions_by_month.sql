SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'undated') AS transaction_month, count(*) AS row_count,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date, sum(net)::DOUBLE AS net_revenue
FROM sales GROUP BY 1
