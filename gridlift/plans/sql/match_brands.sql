WITH wanted AS (SELECT DISTINCT brand AS name FROM games),
candidates AS (SELECT DISTINCT game_provider_name AS name FROM $build_performance)
SELECT name AS brand,
    CASE WHEN is_candidate THEN 'exact' WHEN score < 100 THEN 'similar' WHEN score = 100 THEN 'same_normalised'
        ELSE 'none' END AS status,
    CASE WHEN is_candidate THEN name WHEN score < 100 THEN match_name END AS provider,
    CASE WHEN is_candidate THEN 100 WHEN score < 100 THEN score END AS score
FROM $best_candidates
