"""Clean, validate and reconcile amounts reported by multiple business systems using Spark."""

__version__ = "1.0.0"
