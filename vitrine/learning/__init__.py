"""Spark ML models for imputing missing catalogue values and clustering products."""
