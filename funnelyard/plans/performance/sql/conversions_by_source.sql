SELECT campaign_id, customers_converted AS converted_events,
    (SELECT count(*) FROM checkouts k WHERE k.converted AND k.campaign_id = p.campaign_id) AS paid_checkouts,
    transactions
FROM valid_performance p
