"""Queries bound to a folder of line tables, each with a function of (spark, data_dir)."""
