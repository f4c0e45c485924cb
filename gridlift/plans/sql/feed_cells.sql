-- Every cell of the seven feeds, with its column's type and place.
WITH cells AS (
    SELECT 'daily_tracking' AS table_name, * FROM (SELECT line_no AS _id, COLUMNS(*)::VARCHAR FROM daily_tracking)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE _id)))
    UNION ALL SELECT 'games', * FROM (SELECT search_string_id AS _id, COLUMNS(*)::VARCHAR FROM games)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE _id)))
    UNION ALL SELECT 'site_pages', * FROM (SELECT page_id AS _id, COLUMNS(*)::VARCHAR FROM site_pages)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE _id)))
    UNION ALL SELECT 'game_themes', NULL, * FROM (SELECT COLUMNS(*)::VARCHAR FROM game_themes)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'location_grid', NULL, * FROM (SELECT COLUMNS(*)::VARCHAR FROM location_grid)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'performance_daily', NULL, * FROM (SELECT COLUMNS(*)::VARCHAR FROM performance_daily)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'performance_metadata', NULL, * FROM (SELECT COLUMNS(*)::VARCHAR FROM performance_metadata)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), kinds AS (
    SELECT 'daily_tracking' AS table_name, *, row_number() OVER () AS place FROM (DESCRIBE daily_tracking)
    UNION ALL SELECT 'games', *, row_number() OVER () FROM (DESCRIBE games)
    UNION ALL SELECT 'site_pages', *, row_number() OVER () FROM (DESCRIBE site_pages)
    UNION ALL SELECT 'game_themes', *, row_number() OVER () FROM (DESCRIBE game_themes)
    UNION ALL SELECT 'location_grid', *, row_number() OVER () FROM (DESCRIBE location_grid)
    UNION ALL SELECT 'performance_daily', *, row_number() OVER () FROM (DESCRIBE performance_daily)
    UNION ALL SELECT 'performance_metadata', *, row_number() OVER () FROM (DESCRIBE performance_metadata)
)
SELECT cells.*, column_type, place, column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_numeric
FROM cells JOIN kinds USING (table_name, column_name)
