"""Readers for exported tables, catalog snapshots, the live database, logs and stored files."""
