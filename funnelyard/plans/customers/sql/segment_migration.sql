WITH states AS (
    SELECT customer_id, changed_at, change_type <> 'delete' AS known, if(known, customer_segment, NULL) AS to_segment
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT customer_id, NULL, true, customer_segment FROM valid_customers
),
steps AS (
    SELECT *, lag(known, 1, false) OVER history AS was_known, lag(to_segment) OVER history AS from_segment
    FROM states WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT date_trunc('month', changed_at)::DATE AS change_month,
    if(known = was_known, 'moved', if(known, 'joined', 'left')) AS movement,
    from_segment, to_segment, count(DISTINCT customer_id) AS customers, count(*) AS changes
FROM steps
WHERE changed_at IS NOT NULL AND (known <> was_known OR from_segment IS DISTINCT FROM to_segment)
GROUP BY ALL
