WITH RECURSIVE spellings AS (
    SELECT DISTINCT game_id, lower(regexp_replace(search_name, '[^A-Za-z0-9]', '', 'g')) AS spelling
    FROM games WHERE game_id IS NOT NULL
), reached(game_id, other) AS (
    SELECT game_id, game_id FROM spellings
    UNION
    SELECT r.game_id, b.game_id
    FROM reached r JOIN spellings a ON a.game_id = r.other JOIN spellings b ON b.spelling = a.spelling
    WHERE a.spelling != ''
)
SELECT game_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY game_id
