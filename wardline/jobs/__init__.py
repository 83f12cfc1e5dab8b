"""Batch jobs. Each takes DataFrames as input, and jobs that write also take a store."""
