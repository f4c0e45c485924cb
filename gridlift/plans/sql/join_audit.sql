WITH lefts(left_table, right_table, key_column, id) AS (
    SELECT 'daily_tracking', 'games', 'search_string_id', search_string_id FROM daily_tracking
    UNION ALL SELECT 'daily_tracking', 'games', 'game_id', game_id FROM daily_tracking
    UNION ALL SELECT 'daily_tracking', 'location_grid', 'location_id', location_id FROM daily_tracking
    UNION ALL SELECT 'location_grid', 'site_pages', 'page_id', page_id FROM location_grid
    UNION ALL SELECT 'games', 'game_themes', 'game_id', game_id FROM games
    UNION ALL SELECT 'performance_daily', 'performance_metadata', 'game_group_id', game_group_id FROM performance_daily
), rights(right_table, key_column, id, partners) AS (
    SELECT 'games', 'search_string_id', search_string_id, count(search_string_id) FROM games GROUP BY ALL
    UNION ALL SELECT 'games', 'game_id', game_id, count(game_id) FROM games GROUP BY ALL
    UNION ALL SELECT 'location_grid', 'location_id', location_id, count(location_id) FROM location_grid GROUP BY ALL
    UNION ALL SELECT 'site_pages', 'page_id', page_id, count(page_id) FROM site_pages GROUP BY ALL
    UNION ALL SELECT 'game_themes', 'game_id', game_id, count(game_id) FROM game_themes GROUP BY ALL
    UNION ALL SELECT 'performance_metadata', 'game_group_id', game_group_id, count(game_group_id)
    FROM performance_metadata GROUP BY ALL
), joins AS (
    SELECT left_table, right_table, key_column, count(*) AS left_rows, count(*) - count(partners) AS unmatched_rows,
        sum(coalesce(partners, 1))::BIGINT AS joined_rows
    FROM lefts LEFT JOIN rights USING (right_table, key_column, id) GROUP BY ALL
), keys AS (
    SELECT right_table, key_column, count(id) AS right_keys, count(*) FILTER (partners > 1) AS repeated
    FROM rights GROUP BY ALL
)
SELECT joins.*, right_keys, repeated AS repeated_right_keys, joined_rows = left_rows AS keeps_rows
FROM joins JOIN keys USING (right_table, key_column)
