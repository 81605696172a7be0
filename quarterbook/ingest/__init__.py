"""Flatten fetched JSON documents into rows."""
