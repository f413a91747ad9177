-- Tables that the cross-check statements share. DuckDB evaluates only those that a statement uses.
WITH typed_dates AS (
    SELECT typed, try_strptime(typed, '%Y-%m-%d')::DATE AS parsed
    FROM (
        SELECT start_date AS typed FROM campaigns
        UNION SELECT end_date FROM campaigns
        UNION SELECT transaction_date FROM campaign_transactions
        UNION SELECT transaction_date FROM transaction_corrections
    )
    WHERE regexp_full_match(typed, '\d{4}-\d{1,2}-\d{1,2}') AND typed NOT LIKE '0000%'
),
dated_campaigns AS (
    SELECT c.* REPLACE (s.parsed AS start_date, e.parsed AS end_date)
    FROM campaigns c
    LEFT JOIN typed_dates s ON s.typed = c.start_date
    LEFT JOIN typed_dates e ON e.typed = c.end_date
),
dated_transactions AS (
    SELECT t.* REPLACE (d.parsed AS transaction_date)
    FROM campaign_transactions t LEFT JOIN typed_dates d ON d.typed = t.transaction_date
),
valid_campaigns AS (
    SELECT DISTINCT * FROM dated_campaigns
    WHERE campaign_id IN (SELECT campaign_id FROM (SELECT DISTINCT * FROM campaigns) GROUP BY 1 HAVING count(*) = 1)
),
valid_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
),
valid_transactions AS (
    SELECT DISTINCT * FROM dated_transactions
    WHERE transaction_id IN (
        SELECT transaction_id FROM (SELECT DISTINCT * FROM campaign_transactions) GROUP BY 1 HAVING count(*) = 1
    )
),
-- Transactions with the net amount as an exact decimal, 0 where it is missing.
sales AS (
    SELECT *, coalesce(net_amount, 0)::DECIMAL(18, 2) AS net FROM dated_transactions
),
event_counts AS (
    SELECT campaign_id, count(*) AS sends, count(nullif(opened, false)) AS opens,
        count(nullif(clicked, false)) AS clicks, count(nullif(converted, false)) AS conversions
    FROM campaign_events GROUP BY 1
),
sale_totals AS (
    SELECT campaign_id, count(DISTINCT transaction_id) AS orders, count(DISTINCT customer_id) AS buyers,
        sum(net)::DOUBLE AS revenue, coalesce(revenue / nullif(count(net_amount), 0), 0) AS order_value
    FROM sales GROUP BY 1
),
plan_performance AS (
    SELECT campaign_id, campaign_name, channel, target_segment, start_date, end_date,
        budget, conversion_target, roas_target,
        ifnull(sends, 0) AS customers_sent, ifnull(opens, 0) AS customers_opened,
        ifnull(clicks, 0) AS customers_clicked, ifnull(conversions, 0) AS customers_converted,
        ifnull(orders, 0) AS transactions, ifnull(buyers, 0) AS purchasing_customers,
        ifnull(revenue, 0) AS net_revenue, ifnull(order_value, 0) AS average_order_value,
        opens / sends AS open_rate, if(opens > 0, clicks / opens, NULL) AS click_rate,
        conversions / sends AS conversion_rate, if(clicks > 0, conversions / clicks, NULL) AS click_to_conversion_rate,
        if(budget <> 0, net_revenue / budget, NULL) AS roas,
        if(conversions > 0, budget / conversions, NULL) AS cost_per_conversion
    FROM dated_campaigns LEFT JOIN event_counts USING (campaign_id) LEFT JOIN sale_totals USING (campaign_id)
),
valid_performance AS (
    SELECT DISTINCT * FROM plan_performance WHERE campaign_id IN (SELECT campaign_id FROM valid_campaigns)
),
contact_flags AS (
    SELECT campaign_id, customer_id, bool_or(sent IS TRUE) AS sent, bool_or(opened IS TRUE) AS opened,
        bool_or(clicked IS TRUE) AS clicked, bool_or(converted IS TRUE) AS converted
    FROM campaign_events WHERE campaign_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
),
priced_checkouts AS (
    SELECT k.*, c.end_date, u.loyalty_member,
        if(u.loyalty_member, round_even(gross_amount * 0.1::DOUBLE * 100, 0) / 100 + 0, 0) AS discount_amount,
        round_even((gross_amount - discount_amount) * 100, 0) / 100 + 0 AS price,
        if(status = 'Refunded', 0 - price, price) AS net_amount
    FROM checkouts k LEFT JOIN valid_campaigns c USING (campaign_id) LEFT JOIN valid_customers u USING (customer_id)
),
timely_touches AS (
    SELECT DISTINCT * FROM touch_log
    WHERE occurred_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
)
