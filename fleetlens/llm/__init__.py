"""Training-data operators: search, scoring, deduplication, mixing and token files.

Operators take DataFrames and say in their docstrings what nulls, empty
texts and repeated rows give. ``jobs`` applies each to a folder of tables.
"""
