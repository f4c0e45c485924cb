SELECT table_name, column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM (SELECT *, try_cast(value AS DOUBLE) AS x FROM $feed_cells)
WHERE is_numeric AND table_name IN ('daily_tracking', 'games', 'site_pages') GROUP BY ALL
