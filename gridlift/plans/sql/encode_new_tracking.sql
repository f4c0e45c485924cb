WITH archive AS $build_feature_table,
known AS (SELECT list(DISTINCT flag) AS seen FROM (SELECT unnest(flags) AS flag FROM archive)),
raw_rows AS (SELECT *, NULL::VARCHAR AS provider_party FROM $partner_tiles WHERE play_date IS NOT NULL)
SELECT line_no, rtp_z, pay_lines_z, reels_z, (SELECT count(*) FROM archive a WHERE a.game = e.game) AS occurrences,
    list_filter(e.flags, lambda flag: list_contains(seen, flag)) AS flags,
    list_filter(e.flags, lambda flag: list_contains(seen, flag) IS NOT TRUE) AS unseen_flags
FROM $encoded_rows e, known
