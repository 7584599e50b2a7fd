"""Call-event ingestion, service metrics and reports on Apache Spark."""

__version__ = "0.2.0"
