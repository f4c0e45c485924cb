"""Regression models fitted from per-shard sums and scored in Arrow batches."""
