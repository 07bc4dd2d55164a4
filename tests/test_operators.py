"""Tests for keyed sums, side inputs, sharded joins, ranking and iteration."""

import pytest
from pyspark.sql import functions as F

from flowtally.operators.iteration import iterate
from flowtally.operators.keyed import group_sum
from flowtally.operators.ranking import rank_all
from flowtally.operators.side_input import SideInput, SideRows
from flowtally.operators.skew import ShardedRows, join_skewed, look_up
from tests.awkward import at
from tests.comparing import assert_same_rows

RECORDS_SCHEMA = "`the.word` STRING, amount INT"


@pytest.mark.parametrize("fields", [(0, 1), ("the.word", "amount")])
def test_group_sum_does_not_overflow_int32(table, fields):
    rows = [("a", 2**31 - 1), ("a", 2**31 - 1), (None, 1), (None, -1), ("", None)]
    totals_df = group_sum(table(RECORDS_SCHEMA, rows), *fields)
    assert_same_rows(totals_df, [("a", 2**32 - 2), (None, 0), ("", None)])


@pytest.mark.parametrize("fields", [(2, 1), (-1, 1), (0, "missing"), (True, 1), (1, 0)])
def test_group_sum_rejects_invalid_fields(table, fields):
    with pytest.raises(ValueError, match="field"):
        group_sum(table(RECORDS_SCHEMA, []), *fields)


@pytest.mark.parametrize("n_rows", [0, 10, 11, 45])
def test_side_input_limits_block_size_and_preserves_duplicate_rows(spark, n_rows):
    df = spark.range(n_rows).select(F.least("id", F.lit(3)).alias("value"))
    side_input = SideInput(df, block_rows=10)
    assert side_input.is_one_block == (n_rows <= 10)
    assert max(map(len, side_input.blocks())) <= 10
    assert side_input.count() == n_rows
    assert_same_rows(side_input.rows(), df)
    assert_same_rows(side_input.frame, df)


@pytest.mark.parametrize(
    "max_bytes, is_reachable", [(10_000, True), (-1, True), (-1, False)]
)
@pytest.mark.parametrize("n_copies", [0, 3])
def test_side_rows_iteration_is_repeatable_for_all_distribution_modes(
    table, monkeypatch, max_bytes, is_reachable, n_copies
):
    monkeypatch.setattr(
        "flowtally.operators.side_input.python_can_open", lambda _: is_reachable
    )
    rows = [("a", 2**62 + 1, at(0.5), [1.5]), (None, None, None, None)] * n_copies
    df = table("word STRING, n BIGINT, seen TIMESTAMP, sizes ARRAY<DOUBLE>", rows)
    side_rows = SideRows(df, max_bytes, batch_rows=2)
    assert len(side_rows) == len(rows)
    assert all(len(batch) <= 2 for batch in side_rows.batches())
    for _ in range(2):
        assert_same_rows(
            [(row.word, row.n, row.seen, row.sizes) for row in side_rows], rows
        )


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_sharded_join_spreads_hot_key_across_partitions_and_preserves_rows(
    spark, hot_key
):
    df = spark.range(30_000).selectExpr(
        "id", f"if(id < 20000, {hot_key}, id % 500) AS key"
    )
    key_counts_df = df.groupBy("key").count()
    with ShardedRows.of(df, "key", spread_by="id").pinned("id") as sharded:
        joined_df = sharded.join(key_counts_df).withColumn(
            "task", F.spark_partition_id()
        )
        assert joined_df.groupBy("task").count().agg(F.max("count")).first()[0] < 14_000
        expected = df.selectExpr("key", "id", "count(*) OVER (PARTITION BY key)")
        assert_same_rows(joined_df.drop("task"), expected)


@pytest.mark.parametrize("broadcast_bytes", [1, 1000, 2**30])
def test_skewed_join_preserves_rows_at_any_broadcast_threshold(spark, broadcast_bytes):
    key_expr = "CASE WHEN id < 3000 THEN 'hot' WHEN id < 6000 THEN repeat('long', 500) ELSE hex(id) END"
    df = spark.range(9000).selectExpr(f"{key_expr} AS key", "id")
    joined_df = join_skewed(
        df, df.groupBy("key").count(), "key", "count", broadcast_bytes
    )
    assert_same_rows(joined_df, df.selectExpr("*", "count(*) OVER (PARTITION BY key)"))


@pytest.mark.parametrize("are_few", [False, True])
def test_lookup_keeps_unmatched_rows(spark, are_few):
    df = spark.range(900).selectExpr("greatest(id, 600) AS key", "id")
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        look_up(df, lookup_df, "key", are_few), df.join(lookup_df, "key", "left")
    )


def test_ranks_are_consecutive_across_range_partitions(spark):
    ranked_df = rank_all(spark.range(1, 1001).repartition(7), [F.desc("id")], "id")
    expected = [(n, 1001 - n, sum(range(n, 1001)), 500_500) for n in range(1, 1001)]
    assert_same_rows(ranked_df, expected)


def doubled(state):
    return state.union(state).groupBy("id").agg(F.sum("value").alias("value"))


def test_iterate_runs_requested_iterations_and_truncates_lineage(spark):
    initial_df = spark.range(3).withColumn("value", F.col("id"))
    final_df = iterate(iterate(initial_df, doubled, 4), doubled, 6)
    assert_same_rows(final_df, [(0, 0), (1, 1024), (2, 2048)])
    assert b"ReliableCheckpointRDD" in final_df.rdd.toDebugString()


@pytest.mark.parametrize("rounds", [0, -1])
def test_iterate_requires_at_least_one_iteration(spark, rounds):
    with pytest.raises(ValueError, match="at least one round"):
        iterate(spark.range(1), doubled, rounds)


@pytest.mark.parametrize("max_bytes", [0, 1000])
def test_side_rows_support_list_indexing(spark, max_bytes):
    side_rows = SideRows(spark.range(5), max_bytes, batch_rows=2)
    assert [side_rows[index] for index in range(-5, 5)] == [*side_rows, *side_rows]
    with pytest.raises(IndexError):
        side_rows[5]
