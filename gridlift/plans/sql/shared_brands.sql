SELECT brand FROM games WHERE brand IS NOT NULL INTERSECT SELECT game_provider_name FROM $build_performance
