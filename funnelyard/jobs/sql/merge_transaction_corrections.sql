SELECT transaction_id, customer_id, campaign_id, parsed AS transaction_date, gross_amount, discount_amount, status,
    net_amount, correction_id
FROM transaction_corrections c LEFT JOIN typed_dates ON typed = c.transaction_date
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, correction_id DESC) = 1
    AND change_type <> 'delete'
UNION ALL SELECT *, NULL FROM valid_transactions ANTI JOIN transaction_corrections USING (transaction_id)
