"""Structured Streaming versions of the incremental jobs.

Every job reads a table as a stream of files, keeps its progress in a
checkpoint folder and stores what it maintains as Parquet, so a stop and a
restart neither lose nor repeat rows.
"""
