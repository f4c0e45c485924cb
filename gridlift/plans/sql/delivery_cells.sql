SELECT *,
    regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(value AS DOUBLE)) IS TRUE AS is_decimal
FROM (
    SELECT line_no, file_name, unnest(fields) AS value, unnest(range(1, 16)) AS place, unnest([
        'tracking_id', 'date_page_link', 'track_date', 'search_string_id', 'game_id', 'page_id', 'location_id',
        'old_location_id', 'tile_no', 'grid_col', 'grid_row', 'active', 'weighting_tile', 'location_weighting',
        'weighted_days'
    ]) AS column_name
    FROM $delivery_fields WHERE fields IS NOT NULL
)
