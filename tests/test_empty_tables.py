"""Tests that every catalogue query handles empty input tables."""

import pytest

from flowtally.plans import kmeans, words
from flowtally.plans.catalogue import all_queries
from flowtally.sources.tables import SCHEMAS
from tests.awkward import write_rows

# These queries return a global aggregate or one row per iteration, even for empty input.
FIXED_ROW_COUNTS = {words.approx_vocabulary_size: 1, kmeans.kmeans_round_history: 10}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, [])
    return str(data_dir)


@pytest.mark.parametrize("query", all_queries().values())
def test_query_on_empty_tables(spark, empty_dir, query):
    assert len(query(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(query, 0)
