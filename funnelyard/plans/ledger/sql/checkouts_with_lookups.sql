SELECT * EXCLUDE (discount_amount, price, net_amount) FROM priced_checkouts
