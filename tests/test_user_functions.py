"""Tests for operators that run user-defined Python functions."""

import math
import uuid

import pytest

from flowtally.operators.user_functions import (
    MAX_BUFFERED_RECORDS,
    flat_map,
    map_records,
    reduce_by_key,
)
from flowtally.plans.user_functions import UDF_FLAT_MAP_SQL, count_line_words
from flowtally.session import settings
from flowtally.sources.tables import SCHEMAS, table_path
from flowtally.streaming.feeds import read_parquet_stream
from flowtally.streaming.sinks import start_table, stopping
from tests.awkward import at
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def tiny_batches(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


def test_streaming_flat_map_matches_sql(spark, awkward_dir, tmp_path):
    lines = read_parquet_stream(
        spark, table_path(awkward_dir, "text_lines"), SCHEMAS["text_lines"]
    )
    schema = "word STRING, count BIGINT"
    passthrough_cols = ["file_id", "line_no"]
    records = flat_map(lines, count_line_words, schema, ["line_text"], passthrough_cols)
    stream = start_table(records, str(tmp_path))
    with stopping(stream):
        stream.query.processAllAvailable()
    assert_matches_sql(stream.read(), UDF_FLAT_MAP_SQL, awkward_dir)


def test_generator_output_can_exceed_buffer_limit(spark):
    records_per_row = MAX_BUFFERED_RECORDS + 7
    result_df = flat_map(
        spark.range(3, numPartitions=1),
        lambda number: (
            (number,) for _ in range(records_per_row if number != 1 else 0)
        ),
        "copy BIGINT",
        inputs=["id"],
        keep=["id"],
    )
    assert_same_rows(
        result_df.groupBy("id", "copy").count(),
        [(0, 0, records_per_row), (2, 2, records_per_row)],
    )


def test_values_are_passed_to_udf_unchanged(table):
    schema = "big BIGINT, real DOUBLE, text STRING, instant TIMESTAMP"
    rows = [(2**62 + 1, math.nan, "", at(1e-6)), (None, None, None, None)]
    df = table(schema, rows).coalesce(1)
    assert_same_rows(map_records(df, lambda *values: values, schema, df.columns), rows)


@pytest.mark.parametrize("run", [flat_map, map_records])
def test_setup_and_teardown_run_once_per_partition(
    spark, lines, tmp_path, tiny_batches, run
):
    class LifecycleRecorder:
        def __init__(self):
            self.events = []

        def setup(self, side_inputs):
            self.events.append(side_inputs["greeting"][0].line_text)

        def __call__(self, number):
            self.events.append("row")
            return [(number,)] if run is flat_map else (number,)

        def teardown(self):
            (tmp_path / uuid.uuid4().hex).write_text(" ".join(self.events))

    df = spark.range(8, numPartitions=2)
    side_inputs = {"greeting": lines("hello")}
    assert_same_rows(
        run(df, LifecycleRecorder(), "id BIGINT", ["id"], side_inputs=side_inputs), df
    )
    assert [file.read_text() for file in tmp_path.iterdir()] == [
        "hello row row row row"
    ] * 2


@pytest.mark.parametrize(
    "run",
    [
        lambda df: flat_map(df, lambda n: [(1 // n,)], "r BIGINT", ["id"]),
        lambda df: map_records(df, lambda n: (1 // n,), "r BIGINT", ["id"]),
        lambda df: reduce_by_key(
            df.selectExpr("1", "id"), 0, lambda a, b: (a[0] // 0,)
        ),
    ],
)
def test_udf_exception_fails_job(spark, run):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run(spark.range(3)).collect()


@pytest.mark.parametrize("run", [flat_map, map_records])
def test_stop_iteration_in_udf_raises_instead_of_truncating_output(spark, run):
    with pytest.raises(Exception, match="StopIteration"):
        run(spark.range(3), lambda _: next(iter([])), "r BIGINT", ["id"]).collect()


@pytest.mark.parametrize(
    ("record", "error"), [(None, "not a record"), ((1, 2), "Tuple size")]
)
def test_output_record_must_match_schema(spark, record, error):
    with pytest.raises(Exception, match=error):
        map_records(spark.range(1), lambda _: record, "r BIGINT", ["id"]).collect()


def test_vectorized_udf_must_return_one_value_per_row(spark):
    df = spark.range(4, numPartitions=1)
    with pytest.raises(Exception, match="one value per row"):
        map_records(
            df, lambda ids: (ids[1:],), "r BIGINT", ["id"], vectorized=True
        ).collect()


@pytest.mark.parametrize("held_keys", [1, 1000])
def test_reduce_treats_null_nan_and_zero_as_one_key_each(
    table, tiny_batches, held_keys
):
    keys = [None, math.nan, 0.0, -0.0, 1.5, 1.5, 1.5] * 20 + [9.0]
    df = table("n BIGINT, key DOUBLE", [(1, key) for key in keys])
    reduced_df = reduce_by_key(df, 1, lambda a, b: (a[0] + b[0],), held_keys=held_keys)
    assert_same_rows(
        reduced_df, [(None, 20), (math.nan, 20), (0.0, 40), (1.5, 60), (9.0, 1)]
    )


@pytest.mark.parametrize("whole_bytes", [2**20, 100])
@pytest.mark.parametrize("run", [map_records, flat_map])
def test_retained_side_input_is_complete_for_every_row_at_any_size(
    spark, monkeypatch, whole_bytes, run
):
    monkeypatch.setattr("flowtally.operators.side_input.WHOLE_BYTES", whole_bytes)
    returns_single_record = run is map_records

    class GreaterThanCounter:
        def setup(self, side_inputs):
            self.side = side_inputs["side"]

        def __call__(self, number):
            record = len(self.side), sum(row.id > number for row in self.side)
            return record if returns_single_record else [record]

    df = spark.range(0, 4, 1, 1)
    side_inputs = {"side": spark.range(60)}
    result_df = run(
        df, GreaterThanCounter(), "n INT, n_greater INT", ["id"], ["id"], side_inputs
    )
    assert_same_rows(result_df, [(number, 60, 59 - number) for number in range(4)])
