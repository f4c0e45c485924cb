WITH bands(band_no, band_low, band_high) AS (
    VALUES (1, NULL, 5e3), (2, 5e3, 1e4), (3, 1e4, 1.5e4), (4, 1.5e4, 2.5e4), (5, 2.5e4, 3.5e4), (6, 3.5e4, NULL)
)
SELECT band_no, band_low, band_high, count(row_id) AS row_count, avg(abs(turnover - prediction)) AS mae
FROM bands LEFT JOIN $score_history ON turnover > coalesce(band_low, '-inf') AND turnover <= coalesce(band_high, 'inf')
GROUP BY ALL
