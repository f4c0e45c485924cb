WITH faceted AS (
    SELECT turnover, unnest(['all', 'game_type', 'provider_party']) AS facet,
        unnest(['all', game_type, provider_party]) AS facet_value
    FROM position_history
), ranged AS (
    SELECT *, min(turnover) OVER own AS low, max(turnover) OVER own AS high, count(*) OVER own AS total
    FROM faceted WHERE facet_value IS NOT NULL WINDOW own AS (PARTITION BY facet, facet_value)
), counted AS (
    SELECT facet, facet_value, low, (high - low) / 50 AS width, total, count(*) AS row_count,
        if(low = high, 0, least(49, floor(50 * (turnover - low) / (high - low))))::INT AS bin_no
    FROM ranged GROUP BY ALL
)
SELECT facet, facet_value, bin_no, low + bin_no * width AS bin_low, low + (bin_no + 1) * width AS bin_high, row_count,
    row_count / nullif(total * width, 0) AS density
FROM counted
