WITH runs AS (
    SELECT customer_id, campaign_id, start_date, end_date
    FROM contact_flags JOIN valid_campaigns USING (campaign_id) WHERE start_date <= end_date
),
at_each_start AS (
    SELECT a.customer_id, a.campaign_id, a.start_date, count(*) AS running
    FROM runs a JOIN runs b ON a.customer_id = b.customer_id AND a.start_date BETWEEN b.start_date AND b.end_date
    GROUP BY ALL
)
SELECT customer_id, count(*) AS campaign_count, max(running) AS peak_concurrent,
    first(start_date ORDER BY running DESC, start_date) AS peak_date
FROM at_each_start GROUP BY 1
