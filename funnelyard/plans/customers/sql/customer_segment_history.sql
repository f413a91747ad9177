WITH states AS (
    SELECT customer_id, NULL::TIMESTAMP AS since, {segment: customer_segment, member: loyalty_member} AS state
    FROM valid_customers
    UNION ALL
    SELECT customer_id, changed_at,
        if(change_type = 'delete', NULL, {segment: customer_segment, member: loyalty_member})
    FROM customer_updates QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST)
),
periods AS (SELECT *, lead(since) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST) AS valid_to FROM changes)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST)::INTEGER AS version_no,
    state.segment AS customer_segment, state.member AS loyalty_member, since AS valid_from, valid_to
FROM periods WHERE state IS NOT NULL
