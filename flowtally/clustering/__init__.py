"""K-means and nearest-centre jobs.

Point DataFrames have double columns `x` and `y`; centre DataFrames have `id`, `x` and `y`.
"""
