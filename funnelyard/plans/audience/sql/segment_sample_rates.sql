SELECT customer_segment, count(*) AS eligible,
    (MAP {'New': 0.10, 'Active': 0.40, 'High Value': 0.75, 'At Risk': 0.30})[customer_segment]::DOUBLE AS sample_rate
FROM valid_customers GROUP BY 1
