WITH purchases AS (FROM dated_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
last_day AS (
    SELECT transaction_date FROM purchases GROUP BY 1 ORDER BY count(DISTINCT customer_id) > 1 DESC, 1 DESC LIMIT 1
),
buyers AS (
    SELECT customer_id, list_sort(list(DISTINCT transaction_date)) AS dates
    FROM purchases WHERE transaction_date <= (FROM last_day) GROUP BY 1
),
waits AS (
    SELECT loyalty_member, len(dates) > 1 AS came_back,
        (coalesce(dates[2], (FROM last_day)) - dates[1])::INT AS days
    FROM buyers JOIN valid_customers USING (customer_id)
),
steps AS (
    SELECT loyalty_member, days,
        (SELECT count(*) FROM waits o WHERE o.loyalty_member IS NOT DISTINCT FROM w.loyalty_member AND o.days >= w.days)
            AS waiting,
        count(*) AS returned
    FROM waits w WHERE came_back GROUP BY loyalty_member, days
)
SELECT *, 1 - product(1 - returned / waiting) OVER (PARTITION BY loyalty_member ORDER BY days) AS returned_share
FROM steps
