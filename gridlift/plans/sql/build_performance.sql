SELECT line_no, play_date, game_group_id, game_group_name, game_provider_name, provider_party,
    num_bets, turnover, ggr, distinct_accounts
FROM $upsert_performance JOIN (SELECT DISTINCT * FROM performance_metadata) USING (game_group_id)
WHERE game_group_name IS NOT NULL
