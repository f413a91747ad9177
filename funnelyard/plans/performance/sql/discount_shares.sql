SELECT transaction_id, discount_amount / nullif(gross_amount, 0) AS discount_share FROM campaign_transactions
