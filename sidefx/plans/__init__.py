"""Whole jobs over a folder of tables. Each public job takes (spark, base_dir) and returns a DataFrame."""
