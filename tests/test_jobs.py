"""Test batch job outputs, reports and failure conditions."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    column,
    run_duckdb_query,
    lines,
    make_raw_lines_df,
    read_report,
    collect_tuples,
)
from tillbook.cleaning.derived import with_derived_columns
from tillbook.errors import (
    MissingInputError,
    StatementRefusedError,
    UnsafeOutputError,
    VerificationError,
)
from tillbook.plain_sql import load_sql
from tillbook.plans import etl, quarantine, queries, star
from tillbook.plans.statements import run_statement
from tillbook.quality.queries import check_margin_range
from tillbook.schema import CLEANED_COLUMNS, ORDER_COLUMNS, RAW_HEADERS
from tillbook.sources import extracts, warehouse
from tillbook.sources.tables import order_lines, read_table


@pytest.fixture
def paths(tmp_path):
    return etl.Paths(str(tmp_path / "home"))


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    table_dir = str(tmp_path_factory.mktemp("sales"))
    lines_df = lines(
        spark, {}, {"region": "South", "profit": "50"}, {"order_date": None}
    )
    warehouse.replace_table(with_derived_columns(lines_df), table_dir)
    return warehouse.read_warehouse(spark, table_dir)


def write_and_load(spark, paths, *overrides):
    extracts.write_csv(with_derived_columns(lines(spark, *overrides)), paths.extract)
    return etl.load_extract(spark, paths)


def violations(results):
    return {result.check_name: result.violations for result in results}


def test_cleaning_reports_file_and_row_metrics(spark, tmp_path, paths):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "a.csv").write_text(
        "Order ID,Sales,Profit,Quantity\nA,10,1,1\nB,30,,1\nC,30,3,1\n"
    )
    (raw_dir / "b.csv").write_text("quantity,PROFIT,sales,order-id\n1,1,10.00,A\n")
    (raw_dir / "c.csv").write_text("Sales,Sales\n1,2\n")

    result = etl.clean_deliveries(spark, str(raw_dir), paths)
    etl.profile_extract(spark, paths)

    assert result.rejected_files == 1
    assert list(result.rows.values()) == [4, 4, 4, 1, 1, 2]
    assert result.missing_values["profit"] == 1
    assert "sales" not in result.missing_values
    assert read_report(paths.home, "cleaning")["rows"] == result.rows
    assert [row["order_id"] for row in read_report(paths.home, "sample")] == ["A", "C"]
    assert {row["measure"]: row["q1"] for row in read_report(paths.home, "statistics")}[
        "sales"
    ] == 15
    (rejected,) = spark.read.parquet(f"{paths.home}/rejected").collect()
    assert rejected.file_id.endswith("/c.csv")


def test_raw_export_writes_standard_header_and_overwrites_previous_export(
    spark, tmp_path
):
    extracts.write_raw_csv(lines(spark, {}, {}, {}), str(tmp_path))
    extracts.write_raw_csv(
        lines(spark, {"city": ' "A",\r\n\\ ', "state": None}), str(tmp_path)
    )
    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert tuple(row) == RAW_HEADERS
    assert (row["Order Date"], row["City"], row["State"]) == (
        "01/05/2021",
        ' "A",\r\n\\ ',
        "",
    )


@pytest.mark.parametrize("name", ["delivery.csv", ".hidden"])
def test_refuses_to_overwrite_non_output_files(spark, tmp_path, name):
    raw_dir = tmp_path / "raw[1]"
    raw_dir.mkdir()
    (raw_dir / name).write_text("Sales\n1\n")
    for target in (raw_dir, raw_dir / name):
        with pytest.raises(UnsafeOutputError):
            extracts.write_raw_csv(lines(spark, {}), str(target))
    with pytest.raises(UnsafeOutputError):
        etl.clean_deliveries(spark, str(raw_dir), etl.Paths(str(raw_dir)))
    assert list(raw_dir.iterdir()) == [raw_dir / name]


def test_load_fully_overwrites_table(contrary_spark, paths):
    write_and_load(contrary_spark, paths, {"order_date": date(2019, 1, 1)}, {})
    assert write_and_load(contrary_spark, paths, {"order_date": None}) == 1
    assert column(
        warehouse.read_warehouse(contrary_spark, paths.table), "order_year"
    ) == [None]
    reported_columns = read_report(paths.home, "load")["columns"]
    assert tuple(entry["column_name"] for entry in reported_columns) == CLEANED_COLUMNS


def test_load_fails_on_row_count_mismatch(spark, paths, monkeypatch):
    original_replace = warehouse.replace_table
    monkeypatch.setattr(
        warehouse,
        "replace_table",
        lambda df, table: original_replace(df.filter("row_id > 1"), table),
    )
    with pytest.raises(
        VerificationError, match="2 rows in the extract, 1 in the table"
    ):
        write_and_load(spark, paths, {}, {})


def test_error_lists_all_missing_inputs(spark, paths):
    with pytest.raises(MissingInputError, match="cleaned extract"):
        etl.load_extract(spark, paths)
    Path(paths.extract).mkdir(parents=True)
    with pytest.raises(
        MissingInputError, match=r"cleaned extract .* and the warehouse table"
    ):
        etl.check_load(spark, paths)


def test_checks_pass_on_valid_data_and_fail_on_invalid_data(spark, paths):
    write_and_load(spark, paths, {"profit": "105"}, {"profit": "-105"}, {"sales": "0"})
    etl.assert_checks_passed(etl.check_load(spark, paths))
    assert read_report(paths.home, "checks")["passed"] == 4

    invalid_df = lines(spark, {"profit": "105.01", "region": "", "quantity": None})
    invalid_df = with_derived_columns(invalid_df)
    extracts.write_csv(invalid_df.drop("order_quarter", "segment"), paths.extract)
    results = etl.check_load(spark, paths)
    expected = {"not_null": 2, "margin_range": 1, "row_count": 2, "required_columns": 1}
    assert violations(results) == expected
    with pytest.raises(VerificationError, match=".*".join(expected)):
        etl.assert_checks_passed(results)


def test_quality_suite_violation_counts_match_duckdb(spark, awkward_dir):
    def count_violations(query_name):
        return sum(
            run_duckdb_query(awkward_dir, load_sql(query_name))[
                "violations"
            ].to_pylist()
        )

    assert violations(queries.quality_suite(spark, awkward_dir).collect()) == {
        "not_null": count_violations("quality/check_not_null"),
        "margin_range": count_violations("quality/check_margin_range"),
        "row_count": 0,
        "required_columns": 0,
    }


def test_fresh_load_passes_row_count_and_schema_checks(spark, awkward_dir, paths):
    assert column(
        queries.check_row_count(spark, awkward_dir, paths.home), "passed"
    ) == [True]
    for source_kwargs in ({"extract": paths.extract}, {"table": paths.table}):
        assert (
            queries.check_required_columns(spark, awkward_dir, **source_kwargs)
            .first()
            .passed
        )
    assert queries.check_required_columns(spark, awkward_dir).first().violations == 6

    schema_rows = collect_tuples(
        queries.table_schema_report(spark, awkward_dir, paths.table)
    )
    assert tuple(row[1] for row in schema_rows) == CLEANED_COLUMNS
    (counts,) = collect_tuples(
        run_duckdb_query(awkward_dir, "SELECT count(sales), count(*) FROM order_lines")
    )
    assert schema_rows[17][:5] == (18, "sales", "decimal(18,2)", False, False)
    assert schema_rows[17][5:] == (counts[0], counts[1] - counts[0])


def test_detects_schema_drift_without_modifying_files(spark, table, paths):
    drifted_df = table.drop("order_quarter").withColumns(
        {"order_month": F.col("order_month").cast("string"), "till no.": F.lit(7)}
    )
    warehouse.replace_table(drifted_df, paths.table)
    extracts.write_csv(drifted_df, paths.extract)
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(paths.home).rglob("*")
    }

    dtypes = {
        row[1]: row[2]
        for row in collect_tuples(queries.table_schema_report(spark, "", paths.table))
    }
    assert dtypes == dict(drifted_df.dtypes)
    table_result = queries.check_required_columns(spark, "", table=paths.table).first()
    assert table_result.detail == "order_month is string, order_quarter is missing"
    extract_result = queries.check_required_columns(
        spark, "", extract=paths.extract
    ).first()
    assert extract_result.detail == "order_quarter is missing"
    assert {
        path: path.stat().st_mtime_ns for path in Path(paths.home).rglob("*")
    } == mtimes_before


def test_fast_and_general_readers_clean_raw_export_identically(
    spark, awkward_dir, tmp_path
):
    raw_dir = f"{tmp_path}/raw"
    extracts.write_raw_csv(read_table(spark, awkward_dir, "raw_order_lines"), raw_dir)
    output_paths = {
        own_export: etl.Paths(f"{tmp_path}/{own_export}")
        for own_export in (True, False)
    }
    fast, general = (
        etl.clean_deliveries(spark, raw_dir, output_paths[own_export], own_export)
        for own_export in output_paths
    )
    assert fast == general
    assert_same_rows(
        *[
            collect_tuples(extracts.read_extract(spark, p.extract))
            for p in output_paths.values()
        ]
    )


def test_margin_check_saves_violating_rows(spark, awkward_dir, tmp_path):
    result = check_margin_range(spark, awkward_dir, str(tmp_path)).first()
    margins = column(spark.read.parquet(f"{tmp_path}/offenders"), "profit_margin")
    assert len(margins) == result.violations > 0
    assert min(map(abs, margins)) > 1.05


def test_parameter_binding_prevents_sql_injection(table):
    statement = "SELECT count(*) AS n FROM sales WHERE region = :region;"
    assert run_statement(table, statement, {"region": "North"}).first().n == 2
    assert run_statement(table, statement, {"region": "x' OR 'a' = 'a"}).first().n == 0


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW sales",
        "SET spark.sql.ansi.enabled = false",
        "WITH one AS (SELECT * FROM sales) INSERT INTO sales SELECT * FROM one",
        "SELECT 1; DROP VIEW sales",
        "SELECT no_such_column FROM sales",
    ],
)
def test_rejects_invalid_and_non_query_statements(table, statement):
    with pytest.raises(StatementRefusedError):
        run_statement(table, statement)


def test_quarantine_overwrites_both_outputs(spark, tmp_path):
    quarantine.quarantine_rows(
        make_raw_lines_df(spark, {}, {}, {"sales": "?"}), str(tmp_path)
    )
    quarantine.quarantine_rows(make_raw_lines_df(spark, {}), str(tmp_path))
    assert read_report(tmp_path, "quarantine") == {"accepted": 1, "quarantine": 0}


def test_quarantine_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        quarantine, "split_bad_rows", lambda df: (df.limit(0), df.limit(0))
    )
    with pytest.raises(VerificationError):
        quarantine.quarantine_rows(make_raw_lines_df(spark, {}), str(tmp_path))


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_star_schema_denormalizes_to_source_rows(
    spark, awkward_dir, tmp_path, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(star, "row_hash", lambda columns: F.xxhash64(*columns) % 5)
    source_df = order_lines(spark, awkward_dir)
    tables = star.export_star_schema(source_df, str(tmp_path))
    denormalized = star.denormalize_star_schema(tables).toArrow()

    assert_same_rows(
        collect_tuples(denormalized.select(ORDER_COLUMNS)), collect_tuples(source_df)
    )
    for name, columns in star.DIMENSIONS.items():
        projections = [[star.KEYS[name]], columns, [star.KEYS[name], *columns]]
        assert (
            len(
                {
                    len(set(collect_tuples(denormalized.select(names))))
                    for names in projections
                }
            )
            == 1
        )
    order_dates = sorted(filter(None, denormalized["order_date"].to_pylist()))
    assert tables["calendar"].count() == (order_dates[-1] - order_dates[0]).days + 1


def test_detects_duplicate_dimension_keys_and_orphaned_foreign_keys(spark, tmp_path):
    tables = star.export_star_schema(lines(spark, {}), str(tmp_path))
    with pytest.raises(VerificationError, match=r"place_key .* has 2"):
        star.verify_star_schema(
            tables | {"place": tables["place"].union(tables["place"])}
        )
    with pytest.raises(VerificationError, match=r"product_key .* has 0"):
        star.verify_star_schema(tables | {"product": tables["product"].limit(0)})
