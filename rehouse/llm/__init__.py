"""Prepare a text corpus for language model training: extraction, filtering, deduplication and tokenization.

Operators that annotate rows preserve the input rows and columns. An input column with the same name as an output
column is overwritten; no other names are reserved. Nothing outside this package depends on it.
"""
