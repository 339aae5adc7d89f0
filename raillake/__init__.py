"""A data warehouse of day and night rail services, built and queried with Spark."""

__version__ = "0.1.0"
