SELECT campaign_id, (campaign_id IN (SELECT campaign_id FROM campaigns)) IS TRUE AS planned,
    count(*) AS transaction_rows, count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT customer_id) AS purchasing_customers, count(*) FILTER (status = 'Refunded') AS refund_rows,
    coalesce(sum(gross_amount::DECIMAL(18, 2)), 0)::DOUBLE AS gross_total,
    coalesce(sum(discount_amount::DECIMAL(18, 2)), 0)::DOUBLE AS discount_total,
    sum(if(status = 'Refunded', net, 0))::DOUBLE AS refund_total,
    sum(net)::DOUBLE AS net_revenue, coalesce(net_revenue / nullif(count(net_amount), 0), 0) AS average_order_value
FROM sales GROUP BY 1
