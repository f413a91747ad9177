SELECT checkout_id, printf('BSK-%06d', checkout_id) AS basket_label FROM checkouts
