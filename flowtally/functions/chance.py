"""Deterministic pseudo-random numbers that are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_uniform(row_key: Column | str, seed: int) -> Column:
    """Hash the row key and seed to a uniform value in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), row_key), 12) + 0.5
    ) / 2**52
