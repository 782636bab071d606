"""Cleaning rules for raw DataFrames whose columns are all strings.

Each step skips missing columns and passes unknown columns through.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillbook.functions import notation
from tillbook.schema import (
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    ORDER_COLUMNS,
    ORDER_LINE_SCHEMA,
)

# Rows missing any of these values cannot be used in any report.
REQUIRED_COLUMNS = ("order_id", "sales", "profit", "quantity")


def clean(raw_df: DataFrame, postal_width: int = 1) -> DataFrame:
    """Apply all cleaning rules, returning one typed row per distinct, complete raw row.

    Dropping incomplete rows before deduplicating gives the same result with a smaller shuffle.
    Numbers are cast last, so a row with an unparseable amount is kept, with a null that the data
    quality checks report.
    """
    return normalize_types(
        drop_exact_duplicates(drop_incomplete(parse_nulls_and_dates(raw_df))),
        postal_width,
    )


def standardize_names(raw_df: DataFrame) -> DataFrame:
    """Rename columns from any source to the standard names that the rules expect.

    Raises ``ValueError`` if any resulting name is empty or duplicated.
    """
    names_expr = F.transform(F.lit(raw_df.columns), notation.standard_name)
    (names,) = raw_df.sparkSession.range(0, 1, 1, 1).select(names_expr).first()
    if "" in names or len(set(names)) < len(names):
        raise ValueError(
            f"The headers {raw_df.columns} give empty or repeated names: {names}"
        )
    return raw_df.toDF(*names)


def parse_nulls_and_dates(raw_df: DataFrame) -> DataFrame:
    """Apply the first two rules: convert missing values to null and parse dates."""
    return parse_dates(nullify_missing_values(raw_df))


def normalize_types(df: DataFrame, postal_width: int = 1) -> DataFrame:
    """Apply the last two rules: normalize postal codes and cast numeric columns."""
    return coerce_numbers(normalize_postal_codes(df, postal_width))


def nullify_missing_values(raw_df: DataFrame) -> DataFrame:
    """Convert empty fields and markers such as ``N/A`` to null."""
    names = _existing_columns(raw_df, ORDER_COLUMNS)
    return raw_df.withColumns({name: notation.null_if_missing(name) for name in names})


def parse_dates(df: DataFrame) -> DataFrame:
    """Parse both date columns. Unparseable values become null and their rows are kept."""
    return df.withColumns(
        {name: parse_column(name) for name in _existing_columns(df, DATE_COLUMNS)}
    )


def normalize_numbers(df: DataFrame) -> DataFrame:
    """Canonicalize numeric strings so ``1.5`` equals ``+1.50``. Invalid values are unchanged."""
    names = _existing_columns(df, NUMBER_COLUMNS)
    return df.withColumns(
        {name: notation.canonicalize(name, _get_column_type(name)) for name in names}
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Normalize numbers, then deduplicate on all columns, including the row id."""
    return normalize_numbers(df).distinct()


def is_complete(df: DataFrame) -> Column:
    """Return whether all required fields are non-null. Unparseable values count as present."""
    not_null_checks = [
        F.isnotnull(name) for name in _existing_columns(df, REQUIRED_COLUMNS)
    ]
    return reduce(and_, not_null_checks, F.lit(True))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows that are missing an order id, sales, profit or quantity."""
    return df.filter(is_complete(df))


def normalize_postal_codes(df: DataFrame, width: int = 1) -> DataFrame:
    """Repair spreadsheet formatting of postal codes; see ``notation.normalize_postal_code``."""
    names = _existing_columns(df, ["postal_code"])
    return df.withColumns(
        {name: notation.normalize_postal_code(name, width) for name in names}
    )


def coerce_numbers(df: DataFrame) -> DataFrame:
    """Cast numeric columns. Unparseable values become null and their rows are kept."""
    return df.withColumns(
        {name: parse_column(name) for name in _existing_columns(df, NUMBER_COLUMNS)}
    )


def parse_column(name: str) -> Column:
    """Parse a date or numeric string column into the type declared in the schema."""
    return notation.parse(name, _get_column_type(name))


def _get_column_type(name: str) -> DataType:
    return ORDER_LINE_SCHEMA[name].dataType


def _existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    return [name for name in names if name in df.columns]
