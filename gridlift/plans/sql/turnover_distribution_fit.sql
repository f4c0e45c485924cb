WITH amounts(target, x) AS (
    SELECT 'turnover', turnover FROM position_history
    UNION ALL SELECT 'log10_turnover', log10(if(turnover > 0, turnover, NULL)) FROM position_history
)
SELECT target, count(x) AS value_count, avg(x) AS mean_value, stddev_pop(x) AS std_value,
    if(min(x) < max(x), avg(d ** 3) / std_value ** 3, NULL) AS skew,
    if(min(x) < max(x), avg(d ** 4) / std_value ** 4 - 3, NULL) AS excess_kurtosis
FROM (SELECT *, x - avg(x) OVER (PARTITION BY target) AS d FROM amounts) GROUP BY target
