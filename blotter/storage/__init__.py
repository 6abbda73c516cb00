"""Parquet storage for the record archive, metric tables and scratch directories."""
