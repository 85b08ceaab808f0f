"""Structured Streaming jobs over raw records.

Each job takes streaming DataFrames and a target directory and returns a writer; the caller sets the trigger and
starts the query. Records can arrive arbitrarily late, so jobs keep their state in tables rather than on executors.
"""
