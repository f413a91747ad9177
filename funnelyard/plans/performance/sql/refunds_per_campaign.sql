SELECT campaign_id, count(*) FILTER (status = 'Refunded') AS refund_rows
FROM valid_campaigns LEFT JOIN sales USING (campaign_id) GROUP BY 1
