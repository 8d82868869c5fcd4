"""Batch jobs. Each takes its inputs as DataFrames, writes to a warehouse and is safe to rerun."""
