"""Readers and writers: bulk dumps, raw extract documents, result tables."""
