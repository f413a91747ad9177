FROM valid_customers WHERE customer_segment = 'High Value'
