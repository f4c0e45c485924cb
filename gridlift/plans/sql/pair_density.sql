WITH ranged AS (
    SELECT *, min(value) OVER (PARTITION BY name) AS low, max(value) OVER (PARTITION BY name) AS high
    FROM $history_numbers WHERE value IS NOT NULL AND name IN ('distinct_accounts', 'num_bets', 'tile_no', 'turnover')
), binned AS (
    SELECT row_id, name, if(low = high, 0, least(19, floor(20 * (value - low) / (high - low))))::INT AS bin FROM ranged
)
SELECT a.name AS column_a, b.name AS column_b, game_type, page_type, a.bin AS bin_a, b.bin AS bin_b,
    count(*) AS row_count
FROM position_history JOIN binned a USING (row_id) JOIN binned b USING (row_id) WHERE a.name < b.name GROUP BY ALL
