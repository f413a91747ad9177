WITH sized AS (SELECT *, count(*) OVER (PARTITION BY campaign_id) AS audience FROM contact_flags)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.audience AS audience_a, b.audience AS audience_b,
    count(*) AS shared_customers, count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.customer_id = b.customer_id AND a.campaign_id < b.campaign_id
GROUP BY 1, 2, 3, 4
