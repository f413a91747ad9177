FROM (
    SELECT 'customers' AS table_name, customer_id AS key_value,
        count(*) AS row_count, count(DISTINCT r) AS distinct_rows
    FROM customers r GROUP BY 2
    UNION ALL SELECT 'campaigns', campaign_id, count(*), count(DISTINCT r) FROM campaigns r GROUP BY 2
    UNION ALL SELECT 'campaign_transactions', transaction_id, count(*), count(DISTINCT r)
    FROM campaign_transactions r GROUP BY 2
)
WHERE row_count > 1
