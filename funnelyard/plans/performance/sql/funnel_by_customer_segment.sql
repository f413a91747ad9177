SELECT campaign_id, customer_segment, loyalty_member, count(*) AS customers_sent,
    count(nullif(opened, false)) AS customers_opened, count(nullif(clicked, false)) AS customers_clicked,
    count(nullif(converted, false)) AS customers_converted,
    avg((opened IS TRUE)::INT) AS open_rate, customers_clicked / nullif(customers_opened, 0) AS click_rate,
    avg((converted IS TRUE)::INT) AS conversion_rate,
    customers_converted / nullif(customers_clicked, 0) AS click_to_conversion_rate
FROM campaign_events LEFT JOIN valid_customers USING (customer_id)
GROUP BY 1, 2, 3
