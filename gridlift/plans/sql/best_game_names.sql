WITH wanted AS (SELECT DISTINCT game AS name FROM $partner_tiles),
candidates AS (SELECT DISTINCT game_group_name AS name FROM $build_performance)
SELECT * FROM $best_candidates
