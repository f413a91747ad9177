SELECT customer_id, campaign_id,
    e.sent IS TRUE AS sent,
    (e.sent AND e.opened) IS TRUE AS opened,
    (e.sent AND e.opened AND e.clicked) IS TRUE AS clicked,
    (e.sent AND e.opened AND e.clicked AND e.converted) IS TRUE AS converted,
    (e.opened AND e.sent IS NOT TRUE OR e.clicked AND e.opened IS NOT TRUE OR e.converted AND e.clicked IS NOT TRUE)
        IS TRUE AS out_of_order
FROM campaign_events e
