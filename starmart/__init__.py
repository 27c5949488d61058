"""A dimensional warehouse for review-site data, built and queried with Spark."""

__version__ = "0.1.0"
