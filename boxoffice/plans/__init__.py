"""Marketplace jobs and reports, each a function of (spark, data_dir) or of DataFrames."""
