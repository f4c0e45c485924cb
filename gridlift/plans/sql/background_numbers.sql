SELECT row_id, name, value
FROM (SELECT background_id AS row_id, COLUMNS(* EXCLUDE background_id)::DOUBLE FROM model_background)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE row_id)))
