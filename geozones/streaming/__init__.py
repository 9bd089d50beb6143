"""Structured Streaming jobs over landed files: raw documents and the change feed.

Each job reads a folder of Parquet files as they land, keeps its progress and
state in a checkpoint folder, and writes with exactly-once sinks (the file sink,
or foreachBatch writes keyed by batch id), so a stop and restart neither loses
nor repeats output.
"""
