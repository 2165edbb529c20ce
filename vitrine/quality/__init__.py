"""Profiling for raw exports, and data quality checks and audits for stored tables."""
