"""Tests for the cleaning rules and the order they run in. The malformed values are synthetic."""

from decimal import Decimal

import pytest

from tests.support import column, lines, make_raw_lines_df, collect_tuples
from tillbook.cleaning import audit, rules
from tillbook.cleaning.derived import with_derived_columns
from tillbook.schema import CLEANED_LINE_SCHEMA, ORDER_COLUMNS, RAW_HEADERS


def test_standardizes_raw_column_names(spark):
    raw_df = make_raw_lines_df(spark).toDF(*RAW_HEADERS)
    assert tuple(rules.standardize_names(raw_df).columns) == ORDER_COLUMNS
    for invalid_name in ("Order-ID", "%"):
        with pytest.raises(ValueError, match="empty or repeated"):
            rules.standardize_names(raw_df.withColumnRenamed("City", invalid_name))


def test_deduplicates_rows_that_differ_only_in_formatting(spark):
    raw_df = make_raw_lines_df(
        spark,
        {"order_date": "1/5/2021", "sales": "1.5", "city": "", "ship_date": "never"},
        {
            "order_date": "01/05/2021",
            "sales": "+1.50",
            "city": "N/A",
            "ship_date": None,
        },
    )
    assert rules.clean(raw_df).count() == 1


def test_rows_differing_in_id_invalid_amount_or_raw_postal_code_are_not_duplicates(
    spark,
):
    row_overrides = [
        {},
        {"row_id": "2"},
        {"sales": "x"},
        {"sales": "y"},
        {"postal_code": "10024.0"},
    ]
    assert rules.clean(make_raw_lines_df(spark, *row_overrides)).count() == len(
        row_overrides
    )


def test_missing_amount_drops_row_and_unparseable_amount_becomes_null(spark):
    raw_df = make_raw_lines_df(
        spark, {"row_id": "1", "sales": "NaN"}, {"row_id": "2", "sales": "abc"}
    )
    assert collect_tuples(rules.clean(raw_df).select("row_id", "sales")) == [(2, None)]


def test_skips_missing_columns_and_passes_through_unknown_columns(spark):
    raw_df = make_raw_lines_df(spark, {}).selectExpr("sales", "profit", "'NA' AS note")
    (cleaned_row,) = with_derived_columns(rules.clean(raw_df)).collect()
    expected = {
        "sales": Decimal(100),
        "profit": Decimal(20),
        "note": "NA",
        "profit_margin": 0.2,
    }
    assert cleaned_row.asDict() == expected


def test_cleaned_and_derived_columns_match_declared_schema(spark):
    cleaned_df = with_derived_columns(rules.clean(make_raw_lines_df(spark)))
    assert cleaned_df.schema.simpleString() == CLEANED_LINE_SCHEMA.simpleString()


def test_derived_ratios_round_half_to_even_and_handle_division_by_zero(spark):
    derived_df = with_derived_columns(
        lines(
            spark,
            {"sales": "0.25", "quantity": 2, "profit": "0.25"},
            {"sales": "200", "quantity": 0, "profit": "0.01"},
            {"sales": "200", "quantity": None, "profit": "-0.03"},
            {"sales": "0"},
        )
    )
    assert column(derived_df, "revenue_per_unit") == [0.12, None, None, 0.0]
    assert column(derived_df, "profit_margin") == [1.0, 0.0, -0.0002, None]


def test_cleaning_report_accounts_for_every_row(spark):
    raw_df = make_raw_lines_df(
        spark, {}, {}, *[{"profit": "", "order_date": "?"}] * 3, {"ship_date": "NA"}
    )
    assert dict(collect_tuples(audit.cleaning_report(raw_df))) == {
        "rows_loaded": 6,
        "missing_order_date": 3,
        "missing_ship_date": 1,
        "duplicates_removed": 3,
        "rows_dropped": 1,
        "rows_saved": 2,
    }
    assert dict(collect_tuples(audit.null_audit(raw_df))) == {
        "profit": 1,
        "order_date": 1,
        "ship_date": 1,
    }


def test_rejected_rows_keep_raw_values_and_list_all_reasons(spark):
    raw_df = make_raw_lines_df(
        spark,
        {"row_id": "1", "sales": "200", "profit": "210.01", "discount": "NA"},
        {"row_id": "x", "region": "N/A", "ship_date": "soon", "profit": "-106"},
    )
    accepted_df, rejected_df = audit.split_bad_rows(raw_df)
    assert column(accepted_df, "row_id") == [1]
    assert collect_tuples(rejected_df.select("region", "reasons")) == [
        ("N/A", "missing_critical,bad_date,bad_number,margin_range")
    ]
