"""Warehouse jobs for ingestion, cleaning, curation, repair and serving, and their orchestration."""
