WITH typed AS (
    SELECT *, CASE
        WHEN place = 3 THEN try_strptime(
            regexp_replace(value, '^(\d+/\d+/)(\d\d)\z', '\120\2'),
            ['%d/%m/%Y', '%Y-%m-%d']
        )::DATE::VARCHAR
        WHEN place > 12 THEN if(is_decimal, value, NULL)
        WHEN NOT regexp_full_match(value, '[+-]?\d+(\.0)?') THEN NULL
        WHEN place > 8 THEN try_cast(value AS INT)::VARCHAR
        ELSE try_cast(value AS BIGINT)::VARCHAR END AS clean,
        regexp_full_match(value, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/(\d\d){1,2}') AS looks_like_day
    FROM $delivery_cells
), judged AS (
    SELECT line_no, list(clean ORDER BY place) AS cleaned, CASE
        WHEN bool_or(place != 3 AND value IS NOT NULL AND clean IS NULL) THEN 'bad_number'
        WHEN bool_or(place = 3 AND value IS NOT NULL AND (clean IS NULL OR NOT looks_like_day)) THEN 'bad_date'
        ELSE 'ok' END AS status
    FROM typed GROUP BY line_no
), kept AS (
    SELECT line_no, file_name, coalesce(status, 'bad_shape') AS status, if(status = 'ok', cleaned, NULL) AS v
    FROM $delivery_fields LEFT JOIN judged USING (line_no)
)
SELECT line_no, file_name, status, v[1]::BIGINT AS tracking_id, v[2]::BIGINT AS date_page_link,
    v[3]::DATE AS track_date, v[4]::BIGINT AS search_string_id, v[5]::BIGINT AS game_id, v[6]::BIGINT AS page_id,
    v[7]::BIGINT AS location_id, v[8]::BIGINT AS old_location_id, v[9]::INT AS tile_no, v[10]::INT AS grid_col,
    v[11]::INT AS grid_row, v[12]::INT AS active, v[13]::DOUBLE AS weighting_tile,
    v[14]::DOUBLE AS location_weighting, v[15]::DOUBLE AS weighted_days
FROM kept
