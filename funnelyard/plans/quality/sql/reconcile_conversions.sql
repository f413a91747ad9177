SELECT campaign_id, count(*) FILTER (converted AND bought) AS matched,
    count(*) FILTER (converted AND bought IS NULL) AS converted_without_purchase,
    count(*) FILTER (bought AND NOT converted) AS purchase_without_conversion,
    count(*) FILTER (converted IS NULL) AS purchase_without_contact
FROM contact_flags
FULL JOIN (
    SELECT DISTINCT campaign_id, customer_id, true AS bought FROM campaign_transactions
    WHERE campaign_id IS NOT NULL AND customer_id IS NOT NULL
) USING (campaign_id, customer_id)
GROUP BY 1
