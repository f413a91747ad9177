WITH versions AS (
    SELECT transaction_id, customer_id, campaign_id, net_amount, DATE '0001-01-01' AS known_from FROM valid_transactions
    UNION ALL BY NAME
    SELECT *, date_trunc('month', received_at)::DATE AS known_from FROM transaction_corrections
),
states AS (
    FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS refresh_month FROM transaction_corrections)
    JOIN versions ON known_from <= refresh_month
    QUALIFY row_number() OVER (
        PARTITION BY refresh_month, transaction_id ORDER BY changed_at DESC NULLS LAST, correction_id DESC
    ) = 1
)
SELECT refresh_month, campaign_id, count(*) AS transactions, count(DISTINCT customer_id) AS purchasing_customers,
    coalesce(sum(net_amount::DECIMAL(18, 2)), 0)::DOUBLE AS net_revenue
FROM states WHERE change_type IS DISTINCT FROM 'delete' GROUP BY 1, 2
