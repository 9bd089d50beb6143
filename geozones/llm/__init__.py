"""Operators for preparing text corpora: deduplication, quality, mixing, scoring, archives."""
