"""Approximate counts from fixed-size sketches, without shuffling or storing the full vocabulary.

Input DataFrames have one row per occurrence of a `word`.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers: a standard error of 0.8% in 16 KiB.
_REGISTER_BITS = 14

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 64

_COUNT_MIN_SCHEMA = "depth INT, width INT, row INT, bucket INT, count BIGINT"


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's distinct non-null values."""
    # Hash first so that empty strings, which the sketch would otherwise skip, are counted.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _REGISTER_BITS
    )


def vocabulary_sizes(words: DataFrame, group_column: str) -> DataFrame:
    """Return total and approximate distinct word counts per group, plus an `overall` row."""
    per_group = words.groupBy(group_column).agg(
        F.count("*").alias("n_words"), distinct_sketch("word").alias("sketch")
    )
    overall = per_group.agg(
        F.lit(True).alias("overall"),
        F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    estimate = F.hll_sketch_estimate("sketch").alias("distinct_estimate")
    return (
        per_group.withColumn("overall", F.lit(False))
        .unionByName(overall, allowMissingColumns=True)
        .select("overall", group_column, "n_words", estimate)
    )


def frequent_words(words: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: all words with relative frequency >= `share`, and none below half of it.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count, even
    after merging. It is sized for an error below `share` / 4, and the cutoff is 0.75 * `share`.
    """
    if not 0 < share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {share}")
    n_counters = math.ceil(16 / share)
    n_candidates = math.ceil(2 / share)
    return (
        words.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {n_counters})").alias("sketch"),
            F.count("*").alias("n_words"),
        )
        # Group by a constant so empty partitions skip the merge, which fails without a sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
            F.sum("n_words").alias("n_words"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {n_candidates})")),
            "n_words",
        )
        .toDF("word", "estimate", "n_words")
        .where(F.col("estimate") >= 0.75 * share * F.col("n_words"))
    )


def save_count_min_sketch(
    words: DataFrame, path: str, depth: int = 5, width: int = 2**16
) -> None:
    """Save a count-min sketch as a table of at most `depth` times `width` counters.

    Each row of the sketch hashes every word to one bucket. With the default size, the probability
    of overestimating a count by 0.01% of the total word count is below 1 in 10,000.
    """
    counters = (
        words.select(_explode_buckets(depth, width)).groupBy("row", "bucket").count()
    )
    counters.withColumns({"depth": F.lit(depth), "width": F.lit(width)}).write.parquet(
        path
    )


def estimate_word_counts(
    spark: SparkSession, path: str, query_words: DataFrame
) -> DataFrame:
    """Estimate each query word's count using only a saved count-min sketch. Never underestimates."""
    counters = spark.read.schema(_COUNT_MIN_SCHEMA).parquet(path)
    depth, width, n_words = (
        counters.where(F.col("row") == 0).agg(
            F.max("depth"), F.max("width"), F.sum("count")
        )
    ).first()
    return (
        query_words.select("word", _explode_buckets(depth or 1, width or 1))
        .join(counters, ["row", "bucket"], "left")
        .groupBy("word")
        .agg(F.min(F.coalesce("count", F.lit(0))).alias("estimate"))
        .withColumn("n_words", F.lit(n_words or 0).cast("bigint"))
    )


def _explode_buckets(depth: int, width: int) -> Column:
    hashes = (F.xxhash64(F.lit(row), "word") for row in range(depth))
    buckets = F.array(
        *(F.pmod(word_hash, F.lit(width)).cast("int") for word_hash in hashes)
    )
    return F.posexplode(buckets).alias("row", "bucket")
