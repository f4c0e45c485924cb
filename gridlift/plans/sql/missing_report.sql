SELECT column_name, row_number() OVER (ORDER BY value_count, column_name)::INT AS ranking,
    total - value_count AS null_count, 100 * null_count / nullif(total, 0) AS percent_missing
FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM position_history)
    UNPIVOT (value_count FOR column_name IN (COLUMNS(* EXCLUDE total)))
QUALIFY ranking <= 15
