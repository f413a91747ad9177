WITH days AS (
    SELECT campaign_id, budget, transaction_date, sum(net) AS net
    FROM sales JOIN valid_campaigns USING (campaign_id) WHERE transaction_date IS NOT NULL GROUP BY ALL
),
running AS (
    SELECT d.campaign_id, d.budget, d.transaction_date, d.net::DOUBLE AS net_revenue,
        (sum(e.net) FILTER (d.transaction_date - e.transaction_date < 7))::DOUBLE AS revenue_7d,
        sum(e.net)::DOUBLE AS revenue_to_date
    FROM days d JOIN days e ON e.campaign_id = d.campaign_id AND e.transaction_date <= d.transaction_date
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (budget), revenue_to_date / nullif(budget, 0) AS roas_to_date,
    min(transaction_date) FILTER (revenue_to_date >= budget) OVER (PARTITION BY campaign_id) AS payback_date
FROM running
