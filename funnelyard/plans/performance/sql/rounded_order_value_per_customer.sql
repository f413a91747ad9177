SELECT customer_id, round_even(sum(net)::DOUBLE / greatest(count(net_amount), 1) * 100, 0) / 100 AS average_order_value
FROM sales GROUP BY 1
