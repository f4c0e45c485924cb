-- Encodes the enclosing statement's raw_rows with the scales of the archive's game days.
WITH scales AS (
    SELECT avg(COLUMNS(*)) AS "\0_mean", if(min(COLUMNS(*)) < max(COLUMNS(*)), stddev_pop(COLUMNS(*)), NULL) AS "\0_std"
    FROM (SELECT (rtp_high + coalesce(rtp_low, rtp_high)) / 2 AS rtp, pay_lines, reels FROM $game_days)
)
SELECT raw_rows.*,
    coalesce(((rtp_high + coalesce(rtp_low, rtp_high)) / 2 - rtp_mean) / rtp_std, 0 * rtp_high) AS rtp_z,
    coalesce((pay_lines - pay_lines_mean) / pay_lines_std, 0 * pay_lines) AS pay_lines_z,
    coalesce((reels - reels_mean) / reels_std, 0 * reels) AS reels_z,
    list_sort(list_distinct([
        'brand=' || brand, 'game_type=' || game_type, 'page_name=' || page_name, 'page_type=' || page_type,
        'provider_party=' || provider_party, 'year=' || year(play_date), 'month=' || monthname(play_date),
        'weekday=' || dayname(play_date), 'zone=' || CASE
            WHEN grid_row <= 4 AND grid_col <= 4 THEN 1 WHEN grid_row <= 8 AND grid_col <= 8 THEN 2
            WHEN grid_row <= 12 AND grid_col <= 12 THEN 3 ELSE 4 END
    ] || list_transform(string_split(coalesce(themes, ''), ','), lambda theme: 'theme=' || nullif(theme, '')))) AS flags
FROM raw_rows, scales
