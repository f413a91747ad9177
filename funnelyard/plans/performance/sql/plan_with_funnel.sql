SELECT c.*, ifnull(sends, 0) AS customers_sent, ifnull(opens, 0) AS customers_opened,
    ifnull(clicks, 0) AS customers_clicked, ifnull(conversions, 0) AS customers_converted
FROM dated_campaigns c LEFT JOIN event_counts USING (campaign_id)
