-- Every numeric cell of the archive, nulls included.
SELECT _id AS row_id, name, value
FROM (
    SELECT row_id AS _id,
        COLUMNS(* EXCLUDE (play_date, game, brand, game_type, themes, page_name, page_type, provider_party))::DOUBLE
    FROM position_history
) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE _id)))
