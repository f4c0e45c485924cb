SELECT row_id, game, occurrences, if(occurrences >= 100, game, 'Other') AS popular_name FROM $game_days
