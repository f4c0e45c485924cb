SELECT name AS game, CASE WHEN score < 100 THEN 'repaired' WHEN score = 100 THEN 'same' ELSE 'none' END AS status,
    if(score < 100, match_name, NULL) AS match_name, if(score < 100, score, NULL) AS score
FROM $best_game_names
