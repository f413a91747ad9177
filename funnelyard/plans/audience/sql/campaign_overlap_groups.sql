WITH RECURSIVE sized AS (SELECT *, count(*) OVER (PARTITION BY campaign_id) AS audience FROM contact_flags),
links AS MATERIALIZED (
    SELECT a.campaign_id AS one, b.campaign_id AS other
    FROM sized a JOIN sized b USING (customer_id)
    GROUP BY 1, 2, a.audience, b.audience HAVING 10 * count(*) >= a.audience + b.audience - count(*)
),
reachable AS (
    FROM links UNION SELECT r.one, l.other FROM reachable r JOIN links l ON l.one = r.other
),
grouped AS (SELECT one AS campaign_id, min(other) AS group_id FROM reachable GROUP BY 1)
FROM grouped JOIN (
    SELECT group_id, count(DISTINCT campaign_id) AS group_campaigns, count(DISTINCT customer_id) AS group_customers
    FROM grouped JOIN contact_flags USING (campaign_id) GROUP BY 1
) USING (group_id)
