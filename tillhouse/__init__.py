"""Retail analytics on Spark: medallion tables, marts, data quality checks and market analysis."""

__version__ = "0.1.0"
