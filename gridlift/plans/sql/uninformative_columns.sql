WITH contents AS (
    SELECT table_name, column_name, column_type, place, count(DISTINCT value) AS different,
        list(value ORDER BY _id) AS content
    FROM $feed_cells WHERE table_name IN ('daily_tracking', 'games', 'site_pages') GROUP BY ALL
)
SELECT table_name, column_name, different = 0 AS all_null, different = 1 AS is_constant,
    nullif(first(column_name) OVER (PARTITION BY table_name, column_type, content ORDER BY place),
        column_name) AS same_as,
    different < 2 OR same_as IS NOT NULL AS droppable
FROM contents
