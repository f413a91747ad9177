SELECT customer_id, 'ONE-OFF' AS campaign_id, true AS sent FROM valid_customers WHERE customer_segment = 'High Value'
