"""Clinical intake, triage and monitoring jobs on Apache Spark."""

__version__ = "0.2.0"
