"""Structured Streaming jobs over landing folders of raw rows.

Every job reads a folder that files land in (parquet, one or more rows per
file, processed in landing order), keeps its progress in a checkpoint folder
and can be stopped and restarted at any point without losing or repeating
output. Jobs run with ``availableNow`` by default: they process what has
landed and stop, which suits scheduled runs; pass ``processing_time`` for a
continuously running job.
"""
