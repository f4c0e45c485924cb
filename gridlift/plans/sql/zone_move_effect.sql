WITH days AS (FROM $game_days WHERE turnover > 0)
SELECT a.zone AS from_zone, b.zone AS to_zone, count(*) AS pair_count, count(DISTINCT a.game) AS game_count,
    avg(a.turnover) AS mean_before, avg(b.turnover) AS mean_after, geomean(b.turnover / a.turnover) AS turnover_ratio
FROM days a JOIN days b ON b.game = a.game AND b.play_date = a.play_date + 1 GROUP BY a.zone, b.zone
