"""Corpus preprocessing for language model training.

Every operator takes a DataFrame with `doc_id` and `text` columns and processes the full text. Null
text is treated as empty, and empty input produces empty output. Reports have one row per input row
and ignore extra columns; functions that return documents pass them through, regardless of name.
"""
