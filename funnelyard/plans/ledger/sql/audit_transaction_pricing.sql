SELECT *, CASE
    WHEN discount_amount IS NULL OR net_amount IS NULL THEN 'missing'
    WHEN abs(discount_amount - expected_discount) > 0.005 THEN 'discount'
    WHEN abs(net_amount - expected_net) < 0.005 THEN NULL
    WHEN abs(net_amount + expected_net) < 0.005 THEN 'sign'
    ELSE 'net' END AS fault
FROM (
    SELECT transaction_id, customer_id, status, gross_amount, discount_amount, net_amount,
        if(loyalty_member, round_even(gross_amount * 0.1::DOUBLE * 100, 0) / 100 + 0, 0) AS expected_discount,
        round_even((gross_amount - expected_discount) * 100, 0) / if(status = 'Refunded', -100, 100) + 0 AS expected_net
    FROM campaign_transactions LEFT JOIN valid_customers USING (customer_id) WHERE gross_amount IS NOT NULL
)
WHERE fault IS NOT NULL
