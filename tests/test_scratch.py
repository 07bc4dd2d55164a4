"""Test the lifecycle of intermediate tables in the shared scratch directory."""

import io
from pathlib import Path

import pytest

from flowtally.sources.scratch import (
    materialize,
    materialized,
    scratch_path,
    scratch_scope,
)
from flowtally.sources.text import print_lines


def list_scratch_dirs(spark):
    return set(Path(scratch_path(spark, "any")).parent.glob("*"))


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    dirs_before = list_scratch_dirs(spark)
    with scratch_scope():
        outer_df = materialize(unscoped_df)
        with scratch_scope():
            materialize(outer_df)
            assert len(list_scratch_dirs(spark) - dirs_before) == 2
        assert len(list_scratch_dirs(spark) - dirs_before) == 1
        with materialized(outer_df) as copy_df:
            assert copy_df.count() == 3
    assert list_scratch_dirs(spark) == dirs_before
    assert materialize(unscoped_df).count() == 3


def test_scratch_scope_cleans_up_after_failure(spark):
    dirs_before = list_scratch_dirs(spark)
    with pytest.raises(RuntimeError, match="broke off"), scratch_scope():
        materialize(spark.range(3))
        raise RuntimeError("the job broke off")
    assert list_scratch_dirs(spark) == dirs_before


def test_print_lines_leaves_no_scratch_files(spark, lines):
    dirs_before = list_scratch_dirs(spark)
    out = io.StringIO()
    print_lines(lines("one", None, "three"), out)
    print_lines(lines(), out)
    assert out.getvalue() == "one\n\nthree\n"
    assert list_scratch_dirs(spark) == dirs_before
