-- levenshtein counts bytes, so each pair's characters are first renamed to single bytes.
WITH pairs AS (
    SELECT game, game_group_name, list_distinct(regexp_extract_all(game || game_group_name, '(?s).')) AS alphabet
    FROM (SELECT DISTINCT game FROM games), (SELECT DISTINCT game_group_name FROM performance_metadata)
    WHERE abs(length(game) - length(game_group_name)) <= 2 AND levenshtein(game, game_group_name) <= 8
), renamed AS (
    SELECT game, game_group_name, list_transform([game, game_group_name], lambda name: coalesce(list_aggregate(
        list_transform(regexp_extract_all(name, '(?s).'), lambda letter: chr(list_position(alphabet, letter))),
        'string_agg', ''), '')) AS texts
    FROM pairs
)
SELECT game, game_group_name, levenshtein(texts[1], texts[2])::INT AS distance FROM renamed WHERE distance <= 2
