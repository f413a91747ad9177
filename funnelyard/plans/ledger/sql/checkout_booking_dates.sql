SELECT checkout_id, end_date + lag_days AS transaction_date FROM priced_checkouts
