"""Batch jobs that ingest source documents, then load, build and validate the warehouse."""
