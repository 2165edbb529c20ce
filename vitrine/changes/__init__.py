"""Catalogue change tracking: diffs between exports and change feed processing."""
