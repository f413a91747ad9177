SELECT campaign_id, parsed AS transaction_date, count(*) AS transaction_rows,
    count(*) FILTER (status = 'Refunded') AS refund_rows,
    coalesce(sum(net_amount::DECIMAL(18, 2)), 0)::DOUBLE AS net_revenue
FROM (SELECT DISTINCT * FROM campaign_transactions) t LEFT JOIN typed_dates ON typed = t.transaction_date
GROUP BY 1, 2
