-- The best of the enclosing statement's candidates(name) for each of its wanted(name), by comparing all pairs.
WITH pairs AS (SELECT DISTINCT w.name AS a, c.name AS b, 87 AS at_least FROM wanted w, candidates c)
SELECT name, b AS match_name, score, name IN (SELECT name FROM candidates WHERE name IS NOT NULL) AS is_candidate
FROM (SELECT DISTINCT name FROM wanted WHERE name IS NOT NULL) LEFT JOIN $scored_pairs ON a = name AND score >= 87
QUALIFY row_number() OVER (PARTITION BY name ORDER BY score DESC, b) = 1
