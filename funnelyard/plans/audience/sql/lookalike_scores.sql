WITH RECURSIVE links AS MATERIALIZED (
    SELECT campaign_id, customer_id, count(*) OVER (PARTITION BY customer_id) AS degree,
        (customer_id IN (SELECT customer_id FROM campaign_events WHERE converted)) IS TRUE AS converter
    FROM contact_flags WHERE clicked
),
scores AS (
    SELECT DISTINCT 0 AS step, customer_id, degree, converter, converter::DOUBLE AS score FROM links
    UNION ALL
    SELECT step + 1, customer_id, degree, converter, 0.85 * sum(handed_back) + 0.15 * converter::DOUBLE
    FROM (
        SELECT s.*, avg(s.score / s.degree) OVER (PARTITION BY campaign_id) AS handed_back
        FROM scores s JOIN links USING (customer_id) WHERE step < 10
    )
    GROUP BY 1, 2, 3, 4
)
SELECT customer_id, degree AS clicked_campaigns, score FROM scores WHERE step = 10 AND NOT converter
