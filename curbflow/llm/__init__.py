"""Text corpus preprocessing for LLM training. The rest of the library does not import this package.

The operators take and return DataFrames, and `queries` applies each of them to a data directory.
"""
