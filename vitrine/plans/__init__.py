"""Batch jobs that read their input, write to a warehouse and report the results."""
