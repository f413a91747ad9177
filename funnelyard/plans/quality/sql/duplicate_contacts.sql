SELECT campaign_id, customer_id, count(*) AS row_count, count(DISTINCT r) AS distinct_rows,
    count(*) FILTER (converted) AS converted_rows
FROM campaign_events r GROUP BY 1, 2 HAVING row_count > 1
