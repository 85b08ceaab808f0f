"""Tillhouse: an e-commerce data warehouse built on PySpark, from raw ingestion to star schema and reports."""

__version__ = "0.1.0"
