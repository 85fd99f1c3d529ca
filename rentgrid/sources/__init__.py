"""Readers with declared schemas, collection ingest with id checks, and writers."""
