SELECT campaign_id, transaction_id, customer_id, net_amount AS revenue FROM campaign_transactions
