SELECT play_date, page_type, measure, count(*) AS value_count, avg(x) AS mean_value,
    avg(x) - 1.96 * stddev_samp(x) / sqrt(count(*)) AS band_low,
        avg(x) + 1.96 * stddev_samp(x) / sqrt(count(*)) AS band_high
FROM (SELECT *, unnest(['turnover', 'num_bets']) AS measure, unnest([turnover, num_bets]) AS x FROM position_history)
WHERE page_type IS NOT NULL AND x IS NOT NULL GROUP BY ALL
