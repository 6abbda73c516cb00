"""Batch jobs that read and write the stored tables: reporting, ingestion and maintenance."""
