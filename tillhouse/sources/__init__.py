"""Readers and writers for raw records, uploaded files, partitioned tables, batch exports and the SQL catalog."""
