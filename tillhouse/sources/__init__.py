"""Readers and writers: CSV files, landing tables, the warehouse, batch tables and databases."""
