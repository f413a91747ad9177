WITH cells AS (
    SELECT 'customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'campaigns', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campaigns) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'campaign_events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campaign_events) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'campaign_transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campaign_transactions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
frequencies AS (
    SELECT table_name, column_name, data_type, if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS content,
        count(cells.table_name) AS n
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('customers', 'campaigns', 'campaign_events', 'campaign_transactions')
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, sum(if(content IS NULL, n, 0))::BIGINT AS null_count,
    count(content) AS distinct_count, max(if(content IS NULL, 0, n)) AS top_count,
    max(if(data_type = 'VARCHAR', length(content), NULL))::INTEGER AS max_length
FROM frequencies GROUP BY 1, 2
