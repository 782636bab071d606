"""Tests common to all text queries: parity with reference SQL, where available, and empty input."""

import duckdb
import pytest

from tests.support import assert_same_rows, collect_tuples
from tillbook.catalog import discover_queries
from tillbook.llm import queries
from tillbook.plain_sql import load_sql

DATA_DIR_QUERIES = sorted(
    discover_queries("llm").keys() - {"standard_mix", "standard_packing"}
)


@pytest.mark.parametrize("data", ["small_dir", "odd_corpus"])
@pytest.mark.parametrize("name", ["exact_duplicates", "quality_ledger"])
def test_query_matches_reference_sql(request, contrary_spark, name, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(load_sql(f"llm/{name}")).to_arrow_table()
    actual = getattr(queries, name)(contrary_spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


@pytest.mark.parametrize("name", DATA_DIR_QUERIES)
def test_empty_input_returns_empty_result(spark, empty_corpus, name):
    result_df = getattr(queries, name)(spark, empty_corpus)
    assert result_df.columns[0] == "doc_id"
    assert result_df.collect() == []
