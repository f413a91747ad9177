SELECT checkout_id, status, gross_amount, discount_amount, price, net_amount FROM priced_checkouts
