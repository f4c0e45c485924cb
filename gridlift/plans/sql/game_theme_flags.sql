WITH tokenised AS (
    SELECT *, list_distinct(list_filter(string_split(coalesce(themes, ''), ','), lambda token: token != '')) AS tokens
    FROM $themed_games
), vocabulary AS (
    SELECT coalesce(list_sort(list(DISTINCT token)), []) AS words FROM (SELECT unnest(tokens) AS token FROM tokenised)
)
SELECT search_string_id, game_id, themes,
    list_sort(list_transform(tokens, lambda token: list_position(words, token) - 1)) AS theme_indexes,
    len(words)::INT AS vocabulary_size
FROM tokenised, vocabulary
