"""Data quality tests, audits and profiling."""
