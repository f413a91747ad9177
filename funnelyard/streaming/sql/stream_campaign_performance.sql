SELECT campaign_id, customers_sent, customers_opened, customers_clicked, customers_converted, transactions,
    purchasing_customers, net_revenue, conversion_rate, roas
FROM valid_performance
