WITH pairs AS (SELECT search_name AS a, game AS b, 0 AS at_least FROM games)
SELECT search_string_id, score FROM games LEFT JOIN $scored_pairs ON a = search_name AND b = game
