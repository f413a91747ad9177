SELECT checkout_id, printf('TRX-%06d', row_number() OVER (ORDER BY checkout_id)) AS transaction_id
FROM checkouts WHERE converted
