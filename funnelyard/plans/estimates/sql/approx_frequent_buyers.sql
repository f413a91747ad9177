SELECT customer_id, count(*) AS estimated_rows, (SELECT count(customer_id) FROM campaign_transactions) AS total_rows
FROM campaign_transactions WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING 500 * count(*) >= (SELECT count(customer_id) FROM campaign_transactions)
