"""Prepares text corpora for training language models: filters, deduplicates, mixes and packs."""
