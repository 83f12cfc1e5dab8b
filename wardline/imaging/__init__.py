"""Per-image helpers that Spark tasks call on Arrow batches."""
