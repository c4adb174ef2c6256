"""Operators that prepare a text corpus for training a language model.

Operators take DataFrames with `doc_id` and `text` columns. Unless documented otherwise, null text
is treated as empty, text is never truncated, empty input produces empty output, and other columns
are ignored regardless of their names. Filters preserve the input columns.
Intermediate tables are written to the directory set by `spark.checkpoint.dir`.
"""
