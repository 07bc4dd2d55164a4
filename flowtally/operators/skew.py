"""Skew-resistant joins that keep tasks balanced even when one key has a large share of the rows.

Each joins a large table to a lookup table with one row per key. Use `join_skewed` or `look_up` for
a single join, and `ShardedRows` to join the same rows to a new lookup table in every iteration.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.names import quoted
from flowtally.session import shuffle_partitions
from flowtally.sources.scratch import cached, materialize

# Broadcast size limit for hot-key lookup rows, and the estimated size of a row excluding its key.
HOT_KEY_BROADCAST_BYTES = 4 * 2**20
_LOOKUP_ROW_OVERHEAD_BYTES = 48

# Use several shards per task so that hash partitioning distributes the rows evenly.
_SHARDS_PER_TASK = 4


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    broadcast_bytes: int = HOT_KEY_BROADCAST_BYTES,
) -> DataFrame:
    """Join `df` to a lookup table of a few numeric columns, with row counts per key in `count_col`.

    A lookup row is broadcast if its key's share of the rows is at least its share of
    `broadcast_bytes`. Shares sum to 1, so the broadcast stays within that limit for any data. Rows
    with hot keys are never shuffled; only those with rare keys, which cannot cause skew, are. A key
    may have several lookup rows if they have the same value in `count_col`.
    """
    lookup_df = materialize(lookup_df)
    share = F.col(count_col) / lookup_df.agg(F.sum(count_col)).scalar()
    key_bytes = F.octet_length(F.col(key).cast("string"))
    is_hot = share >= (key_bytes + _LOOKUP_ROW_OVERHEAD_BYTES) / broadcast_bytes
    hot_lookup_df = F.broadcast(lookup_df.where(is_hot))
    rare_joined_df = df.join(hot_lookup_df, key, "left_anti").join(
        lookup_df.where(~is_hot), key
    )
    return df.join(hot_lookup_df, key).unionByName(rare_joined_df)


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, can_broadcast: bool
) -> DataFrame:
    """Left join on a non-null key, using a broadcast join if `can_broadcast`, else a skew join."""
    if can_broadcast:
        return df.join(F.broadcast(lookup_df), key, "left")
    df = materialize(df)
    lookup_with_counts_df = (
        df.groupBy(key).agg(F.count("*").alias("_n_rows")).join(lookup_df, key, "left")
    )
    return join_skewed(df, lookup_with_counts_df, key, "_n_rows").drop("_n_rows")


@dataclass(frozen=True)
class ShardedRows:
    """A large table salted for joins with lookup tables that have one row per key.

    A key that exceeds the target shard size is split into shards, and its lookup row is replicated
    once per shard. Only a few keys per task can exceed that size, so the list of hot keys is always
    bounded by the shuffle partition count. Nothing else is collected or broadcast.
    """

    rows: DataFrame
    key: str
    n_shards: Column

    @classmethod
    def of(cls, df: DataFrame, key: str, spread_by: str) -> "ShardedRows":
        """Shard by `spread_by`, a column that varies within a key. `df` is read more than once."""
        n_shards = _shards_per_key(df, key)
        return cls(
            _with_shard(df, key, F.pmod(F.hash(spread_by), n_shards)), key, n_shards
        )

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Add the non-key columns of `lookup_df` with a null-safe inner join on the key."""
        replicated_df = _with_shard(
            lookup_df, self.key, F.explode(F.sequence(F.lit(0), self.n_shards - 1))
        )
        replicated_df = replicated_df.withColumnsRenamed(
            {self.key: "_their_key", "_shard": "_their_shard"}
        )
        left_key = F.col(quoted(self.key))
        right_key = F.col("_their_key")
        # The key comparison only guards against hash collisions. As an equality it would become
        # a join key, and Spark would reshuffle rows that are already partitioned by shard.
        same_key = F.coalesce(
            left_key.between(right_key, right_key),
            left_key.isNull() & right_key.isNull(),
        )
        join_condition = (F.col("_shard") == F.col("_their_shard")) & same_key
        joined_df = self.rows.join(replicated_df.hint("shuffle_hash"), join_condition)
        return joined_df.drop("_shard", "_their_shard", "_their_key")

    @contextmanager
    def pinned(self, *columns: str) -> Iterator["ShardedRows"]:
        """Cache the key and `columns` by shard, so repeated joins shuffle only the lookup table."""
        n_partitions = shuffle_partitions(self.rows.sparkSession)
        projected_df = self.rows.select(self.key, *columns, "_shard")
        # Sorting improves locality: a key's rows hit the same join and aggregate entries in order.
        partitioned_df = projected_df.repartition(
            n_partitions, "_shard"
        ).sortWithinPartitions("_shard")
        with cached(partitioned_df):
            # Joins can reuse the partitioning of a cache only after it has been materialized.
            partitioned_df.count()
            yield replace(self, rows=partitioned_df)


def _shards_per_key(df: DataFrame, key: str) -> Column:
    """Return each key's shard count, rounded up to a power of two so a few set lookups suffice."""
    with cached(df.groupBy(F.xxhash64(key)).count()) as key_counts_df:
        total = key_counts_df.agg(F.sum("count")).first()[0] or 0
        rows_per_shard = (
            total // (_SHARDS_PER_TASK * shuffle_partitions(df.sparkSession)) + 1
        )
        hot_keys = key_counts_df.where(F.col("count") > rows_per_shard).collect()
    hashes_by_power = defaultdict(list)
    for key_hash, n_rows in hot_keys:
        hashes_by_power[math.ceil(math.log2(n_rows / rows_per_shard))].append(
            f"{key_hash}L"
        )
    n_shards = F.lit(1)
    for power, hashes in sorted(hashes_by_power.items()):
        is_listed = F.expr(f"xxhash64({quoted(key)}) IN ({', '.join(hashes)})")
        n_shards = F.when(is_listed, 2**power).otherwise(n_shards)
    return n_shards


def _with_shard(df: DataFrame, key: str, salt: Column) -> DataFrame:
    salted_df = df.select("*", salt.alias("_number"))
    # XOR with the salt guarantees distinct shard ids within a key.
    shard_expr = f"xxhash64({quoted(key)}) ^ _number AS _shard"
    return salted_df.selectExpr("* EXCEPT (_number)", shard_expr)
