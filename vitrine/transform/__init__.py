"""Transformations from raw export rows to the star schema: cleaning, enrichment and dimensions."""
