"""Parse headers and records from the file parts produced by ``sources.deliveries``.

Every part includes its file's header, so columns are resolved by name within the row. Files with
different schemas are read in a single pass, without a join or a separate job per file.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning import rules
from tillbook.cleaning.derived import with_derived_columns
from tillbook.functions import csv_text, notation
from tillbook.schema import CLEANED_COLUMNS, ORDER_COLUMNS

# Required to clean a file independently, because the profit margin is derived from them.
MONEY_COLUMNS = ("sales", "profit")


def with_header_validation(parts: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Add the raw header ``titles``, normalized ``names`` and a rejection ``reason`` if invalid."""
    names, header = F.col("names"), F.col("header")
    missing = F.array_except(F.lit(list(required)).cast("array<string>"), names)
    reason = (
        F.when(
            F.col("hidden") if "hidden" in parts.columns else F.lit(False),
            "hidden file name",
        )
        .when(header == "", "no header")
        .when(F.array_contains(names, ""), "empty column name")
        .when(F.size(F.array_distinct(names)) < F.size(names), "repeated column name")
        .when(
            F.size(missing) > 0,
            F.concat(F.lit("lacks "), F.array_join(missing, " and ")),
        )
    )
    return (
        parts.withColumn("titles", F.when(header != "", csv_text.fields(header)))
        .withColumn("names", F.transform("titles", notation.standard_name))
        .withColumn("reason", reason)
    )


def rejected_files(parts: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Return the parts of invalid files with their ``reason``. The ``body`` column is optional."""
    return (
        with_header_validation(parts, required)
        .dropna(subset="reason")
        .select(*parts.columns, "reason")
    )


def describe_header_columns(parts: DataFrame) -> DataFrame:
    """Return each header field with its normalized name and validation status."""
    name = F.col("column_name")
    columns = with_header_validation(parts.filter(F.col("part") == 0)).select(
        "file_id", "names", F.posexplode(F.arrays_zip("titles", "names"))
    )
    status = (
        F.when(name == "", "empty")
        .when(F.size("names") - F.size(F.array_remove("names", name)) > 1, "collides")
        .when(F.array_contains(_known_column_names(), name), "known")
        .otherwise("unknown")
    )
    return columns.withColumn("column_name", F.col("col.names")).select(
        "file_id",
        (F.col("pos") + 1).alias("position"),
        F.col("col.titles").alias("raw_header"),
        "column_name",
        status.alias("status"),
    )


def parse_raw_lines(parts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse valid files into one row per record: ``file_id``, ``keep`` and the 21 order columns.

    Order columns are strings. A field is null if its value is missing, the file lacks the column
    or the record has too few fields.
    """
    return rules.nullify_missing_values(
        _parse_valid_parts(parts).select("file_id", *keep, _explode_records())
    )


def infer_column_types(parts: DataFrame) -> DataFrame:
    """Infer the narrowest type (INTEGER, REAL or TEXT) that fits each column of each file.

    Loaders that infer schemas widen a column to REAL for a single missing value and to TEXT for a
    single non-numeric value. This shows where that would happen.
    """
    records = _parse_valid_parts(parts).withColumn("fields", F.explode_outer("records"))
    cells = records.select("file_id", "fields", F.posexplode("names"))
    column_stats = (
        cells.withColumn("value", notation.null_if_missing("get(fields, pos)"))
        .groupBy(
            "file_id",
            (F.col("pos") + 1).alias("position"),
            F.col("col").alias("column_name"),
        )
        .agg(
            F.count("fields").alias("records"),
            F.count("value").alias("values"),
            F.count_if(notation.is_integer("value")).alias("integers"),
            F.count_if(notation.is_number("value")).alias("numbers"),
        )
    )
    inferred_type = (
        F.when(F.col("records") == 0, "TEXT")
        .when(F.col("integers") == F.col("records"), "INTEGER")
        .when(F.col("numbers") == F.col("values"), "REAL")
        .otherwise("TEXT")
    )
    return column_stats.select(
        "file_id",
        "position",
        "column_name",
        inferred_type.alias("inferred_type"),
        "records",
        (F.col("records") - F.col("values")).alias("missing_count"),
    )


def clean_per_file(parts: DataFrame) -> DataFrame:
    """Clean each file independently and add the derived columns.

    Rules for columns missing from a file are skipped. Unknown columns are included in
    deduplication and returned in ``extra_fields`` as semicolon-separated ``name=value`` pairs.
    """
    pairs = F.transform(
        "extras", lambda extra: F.concat_ws("=", extra["name"], extra["value"])
    )
    return (
        with_derived_columns(deduplicate_per_file(parts).filter("is_complete"))
        .withColumn(
            "extra_fields", F.when(F.size("extras") > 0, F.array_join(pairs, ";"))
        )
        .select("file_id", *CLEANED_COLUMNS, "extra_fields")
    )


def deduplicate_per_file(parts: DataFrame) -> DataFrame:
    """Return each file's deduplicated, typed records, including incomplete ones.

    The result has ``file_id``, the order columns, the occurrence count ``copies``, ``is_complete``
    and ``extras``: the name and value of each non-missing unknown field, in header order.
    """
    parsed_parts = _parse_valid_parts(parts, required=MONEY_COLUMNS).withColumns(
        {
            "absent": F.array_except(_known_column_names(), "names"),
            "unknown": F.array_except("names", _known_column_names()),
        }
    )
    extras_expr = "transform(unknown, n -> get(fields, int(array_position(names, n)) - 1)) AS extras"
    records = parsed_parts.select(
        "file_id", "absent", "unknown", _explode_records(extras_expr)
    )

    def build_extra_field(name: Column, value: Column) -> Column:
        extra = F.struct(name.alias("name"), value.alias("value"))
        return F.when(~value.isin(*notation.MISSING_MARKERS), extra)

    required_checks = [
        F.isnotnull(n) | F.array_contains("absent", n) for n in rules.REQUIRED_COLUMNS
    ]
    normalized = rules.normalize_numbers(
        rules.parse_nulls_and_dates(records)
        .withColumn("is_complete", reduce(and_, required_checks))
        .withColumn(
            "extras",
            F.array_compact(F.zip_with("unknown", "extras", build_extra_field)),
        )
        .withColumn("lacks_postal_code", F.array_contains("absent", "postal_code"))
        .drop("absent", "unknown")
    )
    deduplicated = normalized.groupBy(normalized.columns).agg(
        F.count("*").alias("copies")
    )
    postal_code = F.when(~F.col("lacks_postal_code"), F.col("postal_code"))
    return (
        rules.normalize_types(deduplicated)
        .withColumn("postal_code", postal_code)
        .drop("lacks_postal_code")
    )


def _parse_valid_parts(parts: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Return valid parts with parsed ``records`` and the order columns' indices in ``places``."""
    indices = F.transform(
        _known_column_names(), lambda name: F.array_position("names", name) - 1
    )
    records = F.transform(csv_text.records(F.col("body")), csv_text.fields)
    valid_parts = with_header_validation(parts, required).filter(F.isnull("reason"))
    return valid_parts.withColumns(
        {"places": indices.cast("array<int>"), "records": records}
    )


def _explode_records(*extra_exprs: str) -> Column:
    """Explode records into the order columns plus ``extra_exprs`` over each record's ``fields``."""
    columns = [
        f"get(fields, places[{i}]) AS {name}" for i, name in enumerate(ORDER_COLUMNS)
    ]
    return F.expr(
        f"inline(transform(records, fields -> struct({', '.join([*columns, *extra_exprs])})))"
    )


def _known_column_names() -> Column:
    return F.split(F.lit(",".join(ORDER_COLUMNS)), ",")
