SELECT c.*, ifnull(orders, 0) AS transactions, ifnull(buyers, 0) AS purchasing_customers,
    ifnull(revenue, 0) AS net_revenue, ifnull(order_value, 0) AS average_order_value
FROM dated_campaigns c LEFT JOIN sale_totals USING (campaign_id)
