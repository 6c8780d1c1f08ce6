"""Health-insurance claims analytics and fraud classification on Apache Spark."""

__version__ = "0.1.0"
