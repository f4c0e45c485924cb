WITH residuals AS $residual_table,
bins AS (
    SELECT n::INT AS bin_no, if(n > 0, (n - 21) * 1e3, NULL) AS bin_low, if(n < 41, (n - 20) * 1e3, NULL) AS bin_high
    FROM range(42) AS numbers(n)
), counted AS (
    SELECT bins.*, count(row_id) AS row_count
    FROM bins LEFT JOIN residuals ON residual >= coalesce(bin_low, '-inf') AND residual < coalesce(bin_high, 'inf')
    GROUP BY ALL
), fitted AS (
    SELECT *, exp(-0.5 * (((bin_low + bin_high) / 2 - fit_mean) / nullif(fit_std,
        0)) ** 2) / (fit_std * sqrt(2 * pi())) AS density
    FROM counted, (SELECT avg(residual) AS fit_mean, stddev_pop(residual) AS fit_std FROM residuals)
)
SELECT * EXCLUDE (density), if(density < 1e-30, 0, density) AS normal_density FROM fitted
