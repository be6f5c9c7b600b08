"""Load, enrich and audit warehouse item events with Spark."""

__version__ = "0.1.0"
