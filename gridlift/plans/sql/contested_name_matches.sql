WITH candidates AS (
    SELECT min(game_group_name) AS b FROM $build_performance
    GROUP BY trim(lower(regexp_replace(regexp_replace(game_group_name, '[^\x00-\x7F]', '', 'g'), '\W', ' ', 'g')))
), pairs AS (
    SELECT DISTINCT game AS a, b, 87 AS at_least FROM games, candidates
        WHERE brand IN (SELECT brand FROM partner_brands)
)
SELECT a AS game, b AS match_name, score, lead(b) OVER own AS rival_name, lead(score) OVER own AS rival_score,
    score - rival_score AS margin
FROM $scored_pairs WHERE score >= 87
WINDOW own AS (PARTITION BY a ORDER BY score DESC, b)
QUALIFY row_number() OVER own = 1 AND score < 100 AND rival_name IS NOT NULL
