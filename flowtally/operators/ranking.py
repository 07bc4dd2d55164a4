"""Ranking operators that avoid moving an entire table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.session import shuffle_partitions
from flowtally.sources.collection import from_collection
from flowtally.sources.scratch import materialize

Order = Sequence[Column | str]

_OFFSETS_SCHEMA = "_range INT, _rows_before BIGINT, _total_before BIGINT"


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task emits only its local top `k`."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark also applies the limit before the shuffle, so a hot group shuffles `k` rows per task. This
    holds for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def rank_all(df: DataFrame, order_by: Order, count_col: str) -> DataFrame:
    """Add each row's global `rank`, plus the `running_total` and `grand_total` of `count_col`.

    Rows are range-partitioned and ranked in parallel, with one range per shuffle partition. Only
    one summary row per range is collected to the driver.
    """
    spark = df.sparkSession
    n_ranges = shuffle_partitions(spark)
    # Range boundaries come from random sampling, so materialize the result to keep them stable.
    ranged_df = materialize(
        df.repartitionByRange(n_ranges, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    summaries = sorted(
        ranged_df.groupBy("_range").agg(F.count("*"), F.sum(count_col)).collect()
    )
    offsets, n_rows, total = [], 0, 0
    for range_id, range_rows, range_total in summaries:
        offsets.append((range_id, n_rows, total))
        n_rows = n_rows + range_rows
        total = total + range_total
    offsets_df = from_collection(spark, offsets, _OFFSETS_SCHEMA)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Partition by id so that each range gets its own task; hashing would put several in one task.
    partitioned_df = ranged_df.repartitionById(n_ranges, "_range")
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.count("*").over(window)).alias("rank"),
        (F.col("_total_before") + F.sum(count_col).over(window)).alias("running_total"),
        F.lit(total).cast("bigint").alias("grand_total"),
    )
