WITH corrected AS (
    SELECT campaign_id, net_amount FROM (FROM valid_transactions UNION ALL BY NAME FROM transaction_corrections)
    QUALIFY change_type IS DISTINCT FROM 'delete'
        AND row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC NULLS LAST, correction_id DESC) = 1
),
was AS (SELECT campaign_id, sum(net_amount::DECIMAL(18, 2))::DOUBLE AS revenue FROM valid_transactions GROUP BY 1),
becomes AS (SELECT campaign_id, sum(net_amount::DECIMAL(18, 2))::DOUBLE AS revenue FROM corrected GROUP BY 1)
SELECT campaign_id, ifnull(was.revenue, 0) AS recorded_revenue, ifnull(becomes.revenue, 0) AS corrected_revenue,
    recorded_revenue / nullif(budget, 0) AS recorded_roas, corrected_revenue / nullif(budget, 0) AS corrected_roas,
    roas_target,
    CASE ((corrected_roas >= roas_target) IS TRUE)::INT - ((recorded_roas >= roas_target) IS TRUE)::INT
        WHEN 1 THEN 'gained' WHEN -1 THEN 'lost' ELSE 'none'
    END AS target_change
FROM valid_campaigns LEFT JOIN was USING (campaign_id) LEFT JOIN becomes USING (campaign_id)
