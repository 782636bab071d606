"""Tests for incremental file ingestion, using synthetic files and pure-Python reference logic."""

import csv
import io
import re
from collections import Counter
from datetime import datetime

import pytest

from tests.support import assert_same_rows, run_duckdb_query, collect_tuples
from tillbook.changes.queries import etl_incremental_files
from tillbook.cleaning.files import clean_per_file
from tillbook.cleaning.queries import resent_files
from tillbook.cleaning.resends import detect_resent_files as trace_resends
from tillbook.functions.notation import MISSING_MARKERS
from tillbook.plans import etl, evolving
from tillbook.plans.queries import load_evolving_schema
from tillbook.schema import ORDER_COLUMNS, TABLE_SCHEMAS
from tillbook.sources.deliveries import split_into_parts
from tillbook.sources.tables import (
    decimals_to_doubles,
    read_table,
    create_local_dataframe,
)


def make_received_files_df(spark, *files):
    """Build a DataFrame of files received in 2023 from ``(file_id, month, content)`` tuples."""
    rows = [
        (file_id, "export.csv", datetime(2023, month, 1), content)
        for file_id, month, content in files
    ]
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS["file_deliveries"])


def test_resent_records_are_traced_to_earliest_source_file(spark):
    deliveries_df = make_received_files_df(
        spark,
        (9, 1, "City,Sales\nZoë,1\nZoë,1\nb,2\n".encode()),
        (2, 2, 'Sales,Till,City\r\n"1",7,Zoë\r\n2.0,7,b\r\n'.encode("latin-1")),
        (3, 2, b"City,Sales,State\nb,2.0,NA\nb,2,\n,,\n"),
        (4, 1, b"City,City\nb,2\n"),
        (5, 1, b"Till\n7\n"),
    )
    assert sorted(collect_tuples(trace_resends(deliveries_df))) == [
        (2, "partly_resent", 2, 1, 1, 9),
        (3, "resent", 2, 2, 2, 9),
        (4, "rejected", 0, 0, 0, None),
        (5, "empty", 0, 0, 0, None),
        (9, "new", 2, 0, 0, None),
    ]


def test_extra_column_values_are_loaded_unchanged(spark, tmp_path):
    deliveries_df = make_received_files_df(
        spark,
        (1, 1, b"Sales,Profit,Till No.,Order Year\n1,1, 007 ,x\n1,1,NA,x\n"),
        (2, 1, b'till-no,Profit,Sales,City\n"b,\r""",1,1,Ashby\n'),
        (3, 1, b"Sales,Profit,2nd Note\n"),
        (4, 1, b"Sales,Refused\n1,x\n"),
    )
    loaded_df = evolving.load_with_extra_columns(
        deliveries_df, etl.Paths(str(tmp_path))
    )
    assert loaded_df.columns == [*evolving.STANDARD_COLUMNS, "2nd_note", "till_no"]
    profiles = {
        name: tuple(stats)
        for name, *stats in collect_tuples(evolving.profile_columns(loaded_df))
    }
    assert profiles["till_no"] == (True, 3, 2, 2, " 007 ", 'b,\r"')
    assert profiles["2nd_note"] == (True, 3, 0, 0, None, None)
    assert profiles["city"] == (False, 3, 1, 1, None, None)
    assert profiles["order_year"] == (False, 3, 0, 0, None, None)


@pytest.mark.parametrize(
    ("query", "rows"),
    [(resent_files, 0), (etl_incremental_files, 0), (load_evolving_schema, 29)],
)
def test_queries_handle_empty_input(spark, empty_dir, query, rows):
    assert len(query(spark, empty_dir).collect()) == rows


@pytest.fixture(scope="module")
def plain_files(small_dir):
    """Map each file ID, oldest first, to its records as dicts, or ``None`` if its header is invalid."""

    def parse_records(content):
        try:
            text = content.decode("utf-8-sig")
        except UnicodeDecodeError:
            text = content.decode("latin-1")
        header, *rows = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[""]]
        snake_case_names = [
            re.sub(r"[\s/-]+", "_", raw_name.strip().lower()) for raw_name in header
        ]
        column_names = [re.sub("[^a-z0-9_]", "", name) for name in snake_case_names]
        if "" in column_names or len(set(column_names)) < len(column_names):
            return None
        fields = (zip(column_names, row, strict=False) for row in rows)
        return [
            {name: text for name, text in row if text not in MISSING_MARKERS}
            for row in fields
        ]

    ordered_files_sql = (
        "SELECT file_id, content FROM file_deliveries ORDER BY received_at, file_id"
    )
    return {
        file_id: parse_records(content)
        for file_id, content in collect_tuples(
            run_duckdb_query(small_dir, ordered_files_sql)
        )
    }


@pytest.fixture(scope="module")
def cleaned_lines(spark, small_dir):
    parts_df = split_into_parts(read_table(spark, small_dir, "file_deliveries"))
    return decimals_to_doubles(clean_per_file(parts_df)).toArrow()


def test_resend_detection_matches_sequential_reference(spark, small_dir, plain_files):
    first_file_by_record, expected, arrival_order = {}, [], list(plain_files)
    for file_id, rows in plain_files.items():
        distinct_records = set(
            filter(any, [tuple(map(row.get, ORDER_COLUMNS)) for row in rows or []])
        )
        source_counts = Counter(
            first_file_by_record[record]
            for record in distinct_records
            if record in first_file_by_record
        )
        top_source_id = min(
            source_counts,
            key=lambda source_id: (
                -source_counts[source_id],
                arrival_order.index(source_id),
            ),
            default=None,
        )
        expected.append(
            (
                file_id,
                len(distinct_records),
                source_counts.total(),
                len(source_counts),
                top_source_id,
            )
        )
        first_file_by_record = (
            dict.fromkeys(distinct_records, file_id) | first_file_by_record
        )
    assert_same_rows(
        collect_tuples(resent_files(spark, small_dir).drop("status")), expected
    )


def test_incremental_load_matches_sequential_upsert_by_row_id(
    spark, small_dir, plain_files, cleaned_lines
):
    lines = sorted(
        collect_tuples(cleaned_lines), key=lambda line: list(plain_files).index(line[0])
    )
    key_counts = Counter(line[:2] for line in lines)
    expected_by_row_id = {
        line[1]: (*line[1:-1], line[0]) for line in lines if key_counts[line[:2]] == 1
    }
    expected_by_row_id.pop(None, None)
    result_df = etl_incremental_files(spark, small_dir).drop("loaded_at")
    assert_same_rows(collect_tuples(result_df), list(expected_by_row_id.values()))


def test_schema_evolution_preserves_row_and_non_null_counts(
    spark, small_dir, cleaned_lines
):
    profiles = collect_tuples(load_evolving_schema(spark, small_dir))
    extra_fields = [
        f";{text}" for text in cleaned_lines["extra_fields"].drop_null().to_pylist()
    ]
    assert any(is_extra for _, is_extra, *_ in profiles)
    for name, is_extra, row_count, non_null_count, *_ in profiles:
        assert row_count == len(cleaned_lines)
        if is_extra:
            assert non_null_count == sum(f";{name}=" in text for text in extra_fields)
        else:
            assert non_null_count == row_count - cleaned_lines[name].null_count
