"""Star-rating fact tables, reports and models for delivery kitchens, built on Apache Spark."""

__version__ = "0.1.0"
