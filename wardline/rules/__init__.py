"""Load and validate rule files, and compile them to Spark expressions."""
