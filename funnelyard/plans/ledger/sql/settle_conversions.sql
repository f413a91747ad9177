SELECT printf('TRX-%06d', row_number() OVER (ORDER BY checkout_id)) AS transaction_id, customer_id, campaign_id,
    end_date + lag_days AS transaction_date, gross_amount, discount_amount, status, net_amount, checkout_id
FROM priced_checkouts WHERE converted
