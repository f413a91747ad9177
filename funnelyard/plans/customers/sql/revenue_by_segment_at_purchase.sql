SELECT date_trunc('month', transaction_date)::DATE AS purchase_month, known,
    if(known, segment, NULL) AS customer_segment, if(known, member, NULL) AS loyalty_member,
    count(*) AS transaction_rows, sum(net)::DOUBLE AS net_revenue
FROM (
    SELECT transaction_date, net, coalesce(latest.change_type <> 'delete', u.customer_id IS NOT NULL) AS known,
        if(latest.update_id IS NULL, u.customer_segment, latest.customer_segment) AS segment,
        if(latest.update_id IS NULL, u.loyalty_member, latest.loyalty_member) AS member
    FROM sales t
    LEFT JOIN valid_customers u USING (customer_id)
    LEFT JOIN LATERAL (
        FROM customer_updates c WHERE c.customer_id = t.customer_id AND c.changed_at::DATE <= t.transaction_date
        ORDER BY changed_at DESC, update_id DESC LIMIT 1
    ) latest ON true
    WHERE transaction_date IS NOT NULL
)
GROUP BY 1, 2, 3, 4
