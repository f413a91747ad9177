SELECT customer_segment, count(*) AS eligible, least(eligible, 120) AS capped_size FROM valid_customers GROUP BY 1
