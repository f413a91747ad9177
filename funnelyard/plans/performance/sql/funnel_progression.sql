WITH stages AS (
    SELECT campaign_id, stage, stage_order,
        [customers_sent, customers_opened, customers_clicked, customers_converted][stage_order] AS stage_count
    FROM (VALUES ('sent', 1), ('opened', 2), ('clicked', 3), ('converted', 4)) s(stage, stage_order)
    LEFT JOIN valid_performance ON true
),
with_overall AS (
    FROM stages WHERE campaign_id IS NOT NULL
    UNION ALL SELECT NULL, stage, stage_order, coalesce(sum(stage_count), 0)::BIGINT FROM stages GROUP BY 2, 3
)
SELECT *, stage_count / nullif(first(stage_count) OVER w, 0) AS share_of_sent,
    stage_count / nullif(lag(stage_count) OVER w, 0) AS step_rate,
    lag(stage_count) OVER w - stage_count AS drop_off
FROM with_overall
WINDOW w AS (PARTITION BY campaign_id ORDER BY stage_order)
