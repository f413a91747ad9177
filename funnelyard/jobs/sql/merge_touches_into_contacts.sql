WITH touched AS (
    SELECT campaign_id, customer_id, bool_or(stage = 'sent') AS sent, bool_or(stage = 'opened') AS opened,
        bool_or(stage = 'clicked') AS clicked, bool_or(stage = 'converted') AS converted
    FROM touch_log
    WHERE campaign_id IS NOT NULL AND customer_id IS NOT NULL AND stage IN ('sent', 'opened', 'clicked', 'converted')
    GROUP BY 1, 2
)
SELECT customer_id, campaign_id, (e.sent OR t.sent) IS TRUE AS sent, (e.opened OR t.opened) IS TRUE AS opened,
    (e.clicked OR t.clicked) IS TRUE AS clicked, (e.converted OR t.converted) IS TRUE AS converted,
    CASE WHEN e.sent IS NULL THEN 'inserted'
        WHEN t.sent > e.sent OR t.opened > e.opened OR t.clicked > e.clicked OR t.converted > e.converted THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM contact_flags e FULL JOIN touched t USING (campaign_id, customer_id)
