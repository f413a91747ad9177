SELECT checkout_id, status, gross_amount, discount_amount, price FROM priced_checkouts
