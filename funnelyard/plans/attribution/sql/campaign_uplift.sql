WITH periods AS (SELECT * FROM valid_campaigns WHERE start_date <= end_date),
controls AS (SELECT DISTINCT campaign_id, customer_id FROM campaign_holdouts),
members AS (
    SELECT *, false AS treated FROM controls
    UNION ALL
    SELECT *, true FROM (SELECT campaign_id, customer_id FROM campaign_events EXCEPT FROM controls)
),
outcomes AS (
    SELECT m.campaign_id, m.customer_id, treated, (count(t.transaction_date) > 0)::INT AS bought,
        coalesce(sum(t.net_amount::DECIMAL(18, 2)), 0) AS spend
    FROM members m JOIN periods p USING (campaign_id)
    LEFT JOIN dated_transactions t
        ON t.customer_id = m.customer_id AND t.transaction_date BETWEEN p.start_date AND p.end_date + 7
    WHERE m.customer_id IS NOT NULL
    GROUP BY 1, 2, 3
),
arms AS (
    SELECT campaign_id, treated, count(*) AS size, sum(bought)::BIGINT AS buyers, sum(spend)::DOUBLE / count(*) AS mean,
        var_samp(spend) AS variance
    FROM outcomes GROUP BY 1, 2
)
SELECT p.campaign_id, coalesce(t.size, 0) AS treated_customers, coalesce(c.size, 0) AS control_customers,
    coalesce(t.buyers, 0) AS treated_buyers, coalesce(c.buyers, 0) AS control_buyers,
    t.buyers / t.size - c.buyers / c.size AS buyer_uplift, t.mean - c.mean AS spend_uplift,
    sqrt(t.variance / t.size + c.variance / c.size) AS spend_standard_error,
    (t.mean - c.mean) * t.size / nullif(p.budget, 0) AS incremental_roas
FROM periods p
LEFT JOIN (FROM arms WHERE treated) t ON t.campaign_id = p.campaign_id
LEFT JOIN (FROM arms WHERE NOT treated) c ON c.campaign_id = p.campaign_id
