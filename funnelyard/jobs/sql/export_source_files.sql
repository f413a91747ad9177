WITH shaped AS (
    SELECT 'customers' AS table_name, [customer_id, customer_segment] AS texts, [loyalty_member::DOUBLE] AS numbers
    FROM customers
    UNION ALL SELECT 'campaigns', [campaign_id, campaign_name, channel, start_date, end_date, target_segment],
        [budget, conversion_target, roas_target]
    FROM campaigns
    UNION ALL SELECT 'campaign_events', [customer_id, campaign_id], [sent, opened, clicked, converted]::DOUBLE[]
    FROM campaign_events
    UNION ALL SELECT 'campaign_transactions', [transaction_id, customer_id, campaign_id, transaction_date, status],
        [gross_amount, discount_amount, net_amount]
    FROM campaign_transactions
)
SELECT table_name, count(texts) AS row_count,
    count(DISTINCT (texts, numbers)) FILTER (texts IS NOT NULL) AS distinct_rows,
    coalesce(sum(len(texts) - list_count(texts) + len(numbers) - list_count(numbers)), 0)::BIGINT AS null_cells,
    coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_length
FROM (VALUES ('customers'), ('campaigns'), ('campaign_events'), ('campaign_transactions')) v(table_name)
LEFT JOIN shaped USING (table_name)
GROUP BY 1
