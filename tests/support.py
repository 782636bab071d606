"""Helpers for building test inputs and comparing results. All names and amounts are synthetic."""

import json
import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.plain_sql import load_sql
from tillbook.schema import (
    LINE_UPDATE_SCHEMA,
    ORDER_LINE_SCHEMA,
    RAW_LINE_SCHEMA,
    TABLE_SCHEMAS,
)
from tillbook.sources.tables import create_local_dataframe

DEFAULT_LINE = {
    "row_id": 1,
    "order_id": "O-1",
    "order_date": date(2021, 1, 5),
    "ship_date": date(2021, 1, 8),
    "ship_mode": "Van",
    "customer_id": "C-1",
    "customer_name": "Ada Quill",
    "segment": "Trade",
    "country": "Nowhere",
    "city": "Ashby",
    "state": "Upland",
    "postal_code": "10024",
    "region": "North",
    "product_id": "P-1",
    "category": "Tools",
    "sub_category": "Saws",
    "product_name": "Bow Saw",
    "sales": "100.00",
    "quantity": 2,
    "discount": "0.1",
    "profit": "20.00",
}


def line(**overrides):
    """Return the default order line with ``overrides`` applied."""
    row = DEFAULT_LINE | overrides
    decimal_columns = [
        name for name in ("sales", "discount", "profit") if row[name] is not None
    ]
    return row | {name: Decimal(str(row[name])) for name in decimal_columns}


def make_raw_line(**overrides):
    """Return the default order line as strings, with ``overrides`` applied as is."""
    return {name: str(value) for name, value in DEFAULT_LINE.items()} | overrides


def update(update_id, load_day, changed_day, **overrides):
    """Return an update loaded on ``load_day`` and changed on ``changed_day`` of January 2023."""
    metadata = {
        "update_id": update_id,
        "load_date": date(2023, 1, load_day),
        "changed_at": datetime(2023, 1, changed_day),
    }
    return metadata | line(**overrides)


def make_df(spark, rows, schema=ORDER_LINE_SCHEMA):
    return create_local_dataframe(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def lines(spark, *row_overrides):
    """Build a DataFrame with one order line per dict of overrides. Default row IDs start at 1."""
    return make_df(
        spark,
        [
            line(**{"row_id": row_id} | overrides)
            for row_id, overrides in enumerate(row_overrides, start=1)
        ],
    )


def make_raw_lines_df(spark, *row_overrides):
    return make_df(
        spark,
        [make_raw_line(**overrides) for overrides in row_overrides],
        RAW_LINE_SCHEMA,
    )


def updates(spark, *rows):
    return make_df(spark, rows, LINE_UPDATE_SCHEMA)


def make_delivered_files_df(spark, *contents):
    """Build a DataFrame of delivered files, with IDs starting at 1."""
    rows = [
        (file_id, f"export{file_id}.csv", content)
        for file_id, content in enumerate(contents, start=1)
    ]
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["export_files"])


def write_parquet(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(folder, **rows):
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        write_parquet(f"{folder}/{table}.parquet", table, rows.get(table, []))
    return str(folder)


def run_duckdb_query(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_tuples(rows):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def column(rows, name):
    return [value for (value,) in collect_tuples(rows.select(name))]


def sort_rows(rows):
    def sort_key(value):
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if not all(map(_is_close, actual_row, expected_row)):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, query_name, ordered=False):
    """Assert that ``result`` has the same column names, types and rows as the named SQL query."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_duckdb_query(data_dir, load_sql(query_name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_tuples(actual), collect_tuples(expected), ordered)


def read_report(folder, name):
    return json.loads(Path(folder, "reports", f"{name}.json").read_text("utf-8"))


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-9)
    return one == other
