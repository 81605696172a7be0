"""Readers and writers: input tables, landing files and stored tables."""
