"""Exact deduplication that avoids skew by splitting off heavy hitters before the shuffle.

Texts are duplicates if they are identical after removing whitespace. Each group keeps exactly one
row: the longest original text, then the smallest `doc_id` (nulls last), even if both tie. Null,
empty and whitespace-only texts are all duplicates of each other.

A Misra-Gries sketch finds candidate heavy-hitter digests. These are counted exactly and their best
ranks are broadcast, so their duplicates are resolved map-side. Only the remaining digests, none of
which can overload a task, are shuffled. The implementation uses only Spark SQL functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.llm.documents import (
    WHITESPACE,
    to_doc_struct,
    doc_id,
    evaluate_once,
    tie_breaker,
    sanitized_text,
)
from flowtally.session import shuffle_partitions
from flowtally.sources.scratch import materialize

# Bounds on the default number of sketch counters, which also limits the broadcast size.
_MIN_COUNTERS, _MAX_COUNTERS = 1_000, 500_000
# The sketch retains every digest with a row share of at least _SKETCH_SIZE_FACTOR / counters.
_SKETCH_SIZE_FACTOR = 8
_SHARES_PER_TASK = 2
_MERGE_TASKS = 64


def mark_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return each row's `doc_id`, its group's `keep_id` and `group_size`, `kept` and `digest`.

    `digest` is the SHA-256 of the text with whitespace removed. `counters` sets the sketch size and
    never affects the result; the default scales with the number of shuffle partitions.
    """
    # Once materialized, the generated row id is a stable final tie-breaker.
    ranked = docs.select(
        doc_id(), _digest(), _dedup_rank(F.monotonically_increasing_id())
    )
    digests = materialize(ranked)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {"winner": F.min("rank").over(window), "group_size": F.count("*").over(window)}
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(infrequent)
        .select(
            "doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("rank") == F.col("winner")).alias("kept"),
            "digest",
        )
    )


def drop_copies(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate `docs`, returning the retained rows unchanged.

    Heavy-hitter duplicates without the best rank are filtered out before the shuffle.
    """
    ranked = docs.select(
        to_doc_struct(docs), evaluate_once(_digest(), _dedup_rank(F.lit(0)))
    )
    heavy_hitters = F.broadcast(
        find_heavy_hitters(materialize(ranked.drop("doc")), counters)
    )
    candidates = ranked.join(heavy_hitters, "digest", "left").where(
        "winner IS NULL OR winner = rank"
    )
    dedup_window = Window.partitionBy("digest").orderBy("rank", tie_breaker(docs))
    numbered = candidates.withColumn("place", F.row_number().over(dedup_window))
    return numbered.where("place = 1").select("doc.*")


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return each frequent `digest` with its exact `group_size` and minimum `rank` as `winner`."""
    if counters is None:
        target = (
            _SKETCH_SIZE_FACTOR
            * _SHARES_PER_TASK
            * shuffle_partitions(digests.sparkSession)
        )
        counters = min(max(target, _MIN_COUNTERS), _MAX_COUNTERS)
    candidates = digests.join(
        F.broadcast(_misra_gries(digests, counters)), "digest", "left_semi"
    )
    exact_counts = candidates.groupBy("digest").agg(
        F.min("rank").alias("winner"), F.count("*").alias("group_size")
    )
    # The sketch depends on input order, so materialize the result before using it to split rows.
    return materialize(exact_counts.where("group_size > 1"))


def _misra_gries(digests: DataFrame, counters: int) -> DataFrame:
    """Return at most `counters` candidate digests, including all frequent ones.

    Spark's `approx_top_k` functions use the mergeable Misra-Gries sketch of Anderson et al.
    (2017): when the sketch is full, all counters are decremented and those at zero are freed. Each
    task sketches its own input, and only the sketches are shuffled, then merged in two stages.
    """
    return (
        digests.select(
            F.hex("digest").alias("item"), F.spark_partition_id().alias("task")
        )
        .groupBy(F.col("task") % _MERGE_TASKS)
        .agg(F.expr(f"approx_top_k_accumulate(item, {counters}) AS summary"))
        # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit(True))
        .agg(F.expr(f"approx_top_k_combine(summary, {counters}) AS summary"))
        .select(F.inline(F.expr(f"approx_top_k_estimate(summary, {counters})")))
        .select(F.unhex("item").alias("digest"))
    )


def _digest() -> Column:
    text = sanitized_text()
    for char in WHITESPACE:
        text = F.replace(text, F.lit(char))
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _dedup_rank(final_tie_breaker: Column) -> Column:
    """Build the deduplication sort key. The row with the smallest key is kept."""
    return F.struct(
        (-F.length(sanitized_text())).alias("shortness"),
        F.isnull("doc_id").alias("lacks_id"),
        doc_id(),
        final_tie_breaker.alias("last_word"),
    ).alias("rank")
