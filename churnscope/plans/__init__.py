"""The analyses: one function per result table, DataFrames in and out."""
