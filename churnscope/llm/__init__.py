"""Training-data preparation over tables of text: sharding, filtering, de-duplication, packing.

Nothing outside this package imports it. Each module holds one operator that
takes and returns DataFrames; :mod:`churnscope.llm.jobs` applies them to the
stored tables.
"""
