"""Structured Streaming jobs. Each incrementally updates tables in a store and resumes from its checkpoint."""
