WITH cells(table_name, column_name, value_text) AS (
    SELECT 'daily_tracking', 'page_id', page_id::VARCHAR FROM daily_tracking
    UNION ALL SELECT 'games', 'game_type', game_type FROM games
    UNION ALL SELECT 'game_themes', 'theme', theme FROM game_themes
    UNION ALL SELECT 'location_grid', unnest(['page_id', 'active']), unnest([page_id, active])::VARCHAR
        FROM location_grid
    UNION ALL SELECT 'performance_metadata', 'game_group_id', game_group_id::VARCHAR FROM performance_metadata
    UNION ALL SELECT 'position_history', unnest(['game_type', 'brand', 'provider_party', 'page_type', 'page_name']),
        unnest([game_type, brand, provider_party, page_type, page_name]) FROM position_history
)
SELECT table_name, column_name, value_text, count(*) AS row_count,
    rank() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC) AS ranking
FROM cells WHERE value_text IS NOT NULL GROUP BY table_name, column_name, value_text
