"""Readers with declared schemas, the snapshot store and ingestion jobs."""
