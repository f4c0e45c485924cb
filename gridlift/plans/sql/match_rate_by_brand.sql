WITH days AS (SELECT DISTINCT play_date, game_group_name AS name FROM $build_performance WHERE turnover IS NOT NULL)
SELECT b.brand, count(t.line_no) AS tracked_rows, count(e.name) AS exact_rows, count(r.name) AS repaired_rows,
    count(w.name) AS widened_rows, tracked_rows - repaired_rows AS unmatched_rows,
    repaired_rows / nullif(tracked_rows, 0) AS match_rate
FROM partner_brands b
LEFT JOIN $partner_tiles t ON t.brand = b.brand
LEFT JOIN $best_game_names m ON m.name = t.game
LEFT JOIN days e ON e.play_date = t.play_date AND e.name = t.game
LEFT JOIN days r ON r.play_date = t.play_date AND r.name = if(score < 100, match_name, t.game)
LEFT JOIN days w ON w.play_date = t.play_date
    AND w.name = if(score < 100 OR score = 100 AND NOT is_candidate, match_name, t.game)
GROUP BY b.brand
