SELECT customer_id, customer_segment, loyalty_member, changed_at
FROM customer_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_type <> 'delete'
UNION ALL SELECT *, NULL FROM valid_customers ANTI JOIN customer_updates USING (customer_id)
