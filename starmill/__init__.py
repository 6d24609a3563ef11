"""A marketplace order warehouse on Spark: builds a validated star schema and reports from CSV."""

__version__ = "0.1.0"
