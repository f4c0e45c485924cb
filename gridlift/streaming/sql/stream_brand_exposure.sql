SELECT play_date, brand, page_type, count(*) AS tile_count, sum(weighted_days) AS weighted_days
FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM $dated_tracking) t
LEFT JOIN games USING (search_string_id)
LEFT JOIN location_grid l USING (location_id)
LEFT JOIN site_pages p ON p.page_id = l.page_id
WHERE play_date IS NOT NULL GROUP BY ALL
