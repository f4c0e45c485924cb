SELECT * FROM $build_tracking WHERE brand IN (SELECT brand FROM partner_brands)
