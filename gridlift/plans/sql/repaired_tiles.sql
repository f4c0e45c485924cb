SELECT t.* EXCLUDE (game), t.game AS tracked_game, coalesce(m.match_name, t.game) AS game
FROM $partner_tiles t LEFT JOIN $match_game_names m ON m.game = t.game
