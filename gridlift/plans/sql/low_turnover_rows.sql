SELECT row_id, play_date, game, brand, num_bets, turnover, ggr, distinct_accounts FROM position_history
    WHERE turnover < 50
