WITH binned AS (
    SELECT row_id, name, turnover, if(value IS NULL, -1,
        10 * (rank() OVER (PARTITION BY name ORDER BY value NULLS LAST) - 1) // greatest(1,
            count(value) OVER (PARTITION BY name))
    ) AS bin
    FROM $history_numbers JOIN position_history USING (row_id) WHERE name IN (SELECT name FROM $background_numbers)
), signals AS (
    SELECT *, avg(turnover) OVER (PARTITION BY name, bin) AS signal FROM binned
), paired AS (
    SELECT a.name AS own, b.name AS given, a.signal, avg(a.signal) OVER (PARTITION BY a.name, b.name, b.bin) AS expected
    FROM signals a JOIN signals b ON a.row_id = b.row_id AND a.name != b.name
), shares AS (
    SELECT own, given, if(min(signal) < max(signal), avg((signal - expected) ** 2) / var_pop(signal), 1) AS remaining
    FROM paired GROUP BY own, given
)
SELECT a.own AS feature_a, a.given AS feature_b, a.remaining AS a_given_b, b.remaining AS b_given_a,
    greatest(a.remaining, b.remaining) AS distance
FROM shares a JOIN shares b ON b.own = a.given AND b.given = a.own WHERE a.own < a.given
