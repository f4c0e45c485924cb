"""Column expressions for dates, names, similarity scores, seeded sampling, grid zones and binning."""
