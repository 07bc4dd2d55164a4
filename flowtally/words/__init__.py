"""Batch word counting: exact counts, reports, sketches and incremental totals."""
