-- Scores the enclosing statement's pairs(a, b, at_least). A score under at_least may be too low or left out.
WITH normal AS (
    SELECT DISTINCT a, b, at_least, list_transform([a, b], lambda name: trim(lower(
        regexp_replace(regexp_replace(name, '[^\x00-\x7F]', '', 'g'), '[^A-Za-z0-9_]', ' ', 'g')))) AS texts
    FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
), worded AS (
    SELECT a, b, at_least,
        if(length(texts[1]) <= length(texts[2]), texts[1], texts[2]) AS short,
        if(length(texts[1]) <= length(texts[2]), texts[2], texts[1]) AS long,
        list_sort(regexp_extract_all(short, '[^ ]+')) AS short_words,
        list_sort(regexp_extract_all(long, '[^ ]+')) AS long_words
    FROM normal
), shared AS (
    SELECT *, list_sort(list_intersect(short_words, long_words)) AS common FROM worded
), phrased AS (
    SELECT a, b, at_least, short, long, list_transform([
        short_words, long_words, common,
        common || list_sort(list_distinct(list_filter(short_words, lambda word: NOT list_contains(common, word)))),
        common || list_sort(list_distinct(list_filter(long_words, lambda word: NOT list_contains(common, word))))
    ], lambda words: coalesce(list_aggregate(words, 'string_agg', ' '), '')) AS phrases
    FROM shared
), comparisons AS (
    SELECT a, b, at_least, 100 AS weight, short AS p, long AS q FROM phrased
    UNION ALL
    SELECT a, b, at_least, 95, phrases[unnest([1, 3, 3, 4])], phrases[unnest([2, 4, 5, 5])]
    FROM phrased WHERE length(long) < 1.5 * length(short)
    UNION ALL
    SELECT a, b, at_least, if(length(long) > 8 * length(short), 60, 90), short,
        substr(long, unnest(generate_series(1, length(long) - length(short) + 1)), length(short))
    FROM phrased WHERE length(long) >= 1.5 * length(short) AND short != ''
), common_lengths AS (
    -- ends[k + 1] is the shortest beginning of p that has k characters in common with what was read of q.
    SELECT a, b, weight, length(p) + length(q) AS total, if(p = '' OR q = '', 0, len(list_reduce(
        list_transform(range(length(q)), lambda i: [i + 1]),
        lambda ends, place: list_filter(list_transform(range(len(ends) + 1), lambda k: if(k = 0, 0, least(
            ends[k + 1], ends[k] + nullif(instr(substr(p, ends[k] + 1), substr(q, place[1], 1)), 0)
        ))), lambda found: found IS NOT NULL),
        [0::BIGINT]
    )) - 1) AS common
    FROM comparisons
    WHERE weight * (length(p) + length(q) - levenshtein(p, q)) >= (at_least - 1) * (length(p) + length(q))
)
SELECT a, b, max(round_even(weight * round_even(200 * common / greatest(total, 1), 0) / 100, 0))::INT AS score
FROM common_lengths GROUP BY a, b
