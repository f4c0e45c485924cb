WITH spellings AS (
    SELECT 'daily_tracking' AS feed, track_date AS day_text FROM daily_tracking
    UNION ALL
    SELECT 'performance_daily', begin_time FROM performance_daily
), counted AS (
    SELECT feed, day_text, trim(day_text, ' ') AS text, count(*) AS row_count
    FROM spellings WHERE day_text IS NOT NULL GROUP BY ALL
), parts AS (
    SELECT *, CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN string_split(text, '-')
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN list_reverse(string_split(text, '/'))
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d\d')
            THEN ['20' || right(text, 2), split_part(text, '/', 2), split_part(text, '/', 1)]
    END::INT[] AS ymd
    FROM counted
)
SELECT feed, day_text, if(ymd[1] > 0, try(make_date(ymd[1], ymd[2], ymd[3])), NULL) AS play_date, row_count FROM parts
