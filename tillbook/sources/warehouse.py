"""Read and write the Parquet warehouse table, partitioned by order year for partition pruning."""

import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from tillbook.errors import MissingInputError
from tillbook.schema import CLEANED_LINE_SCHEMA, TEXT, quoted, build_schema
from tillbook.sources import storage
from tillbook.sources.tables import create_local_dataframe

YEAR_COLUMN = "order_year"

COLUMN_DESCRIPTION_SCHEMA = build_schema(
    position=IntegerType(),
    column_name=TEXT,
    data_type=TEXT,
    not_null=BooleanType(),
    is_key=BooleanType(),
)

_LOAD = "_LOAD"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ColumnDescription(NamedTuple):
    """Metadata for one column of a stored table, matching ``COLUMN_DESCRIPTION_SCHEMA``."""

    position: int
    column_name: str
    data_type: str
    not_null: bool
    is_key: bool


def read_warehouse(
    spark: SparkSession, table: str, schema: StructType = CLEANED_LINE_SCHEMA
) -> DataFrame:
    """Read the warehouse table, restoring the year column to its position in ``schema``."""
    if not storage.exists(spark, table):
        raise MissingInputError(
            f"There is no warehouse table at {table}; run the load job"
        )
    return spark.read.schema(schema).parquet(table).selectExpr(*schema.names)


def read_with_inferred_schema(spark: SparkSession, table: str) -> DataFrame:
    """Read any Parquet table, inferring the schema from its files.

    The year column is moved back before the month because Spark places partition columns last.
    """
    if not storage.exists(spark, table):
        raise MissingInputError(f"There is no table at {table}")
    df = spark.read.parquet(table)
    columns = df.columns
    if YEAR_COLUMN in columns and "order_month" in columns:
        columns.remove(YEAR_COLUMN)
        columns.insert(columns.index("order_month"), YEAR_COLUMN)
    if (YEAR_COLUMN, "void") in df.dtypes:
        df = df.withColumn(YEAR_COLUMN, F.lit(None).cast("int"))
    return df.select(*map(quoted, columns))


def replace_table(
    lines: DataFrame, table: str, stored_by: Sequence[str] = (YEAR_COLUMN,)
) -> None:
    """Create or fully overwrite the table, dropping any partitions absent from ``lines``."""
    _overwrite(lines, table, "static", stored_by)


def load_table(lines: DataFrame, table: str) -> int:
    """Overwrite the table with a new load ID and return the row count.

    The schema is preserved even if ``lines`` is empty.
    """
    spark = lines.sparkSession
    replace_table(lines, table)
    row_count = spark.read.schema(lines.schema).parquet(table).count()
    if not row_count:
        _overwrite(create_local_dataframe(spark, [], lines.schema), table, "static", ())
    storage.mark(spark, table, _LOAD, uuid.uuid4().hex)
    return row_count


def get_load_id(spark: SparkSession, table: str) -> str:
    """Return the unique ID of the table's current load, or ``"unnamed"`` if it has none."""
    has_load_id = storage.exists(spark, f"{table}/{_LOAD}")
    return storage.read_marker(spark, table, _LOAD) if has_load_id else "unnamed"


def publish(lines: DataFrame, name: str, table: str) -> None:
    """Write ``lines`` to ``table`` and create or replace ``name`` in the session catalog."""
    writer = storage.overwriting(lines, table).option(
        "partitionOverwriteMode", "static"
    )
    location = storage.qualify_path(lines.sparkSession, table)
    storage.enable_concurrent_writers(lines.sparkSession)
    writer.saveAsTable(name, format="parquet", partitionBy=YEAR_COLUMN, path=location)


def overwrite_partitions(
    lines: DataFrame, table: str, stored_by: Sequence[str]
) -> None:
    """Overwrite the partitions present in ``lines``, leaving all others untouched."""
    _overwrite(lines, table, "dynamic", stored_by)


def truncate_partition(spark: SparkSession, folder: str) -> None:
    """Remove all rows from one partition, which ``overwrite_partitions`` cannot do."""
    replace_table(create_local_dataframe(spark, [], CLEANED_LINE_SCHEMA), folder)


def year_partition_path(table: str, year: int | None) -> str:
    """Return the partition path for ``year``; ``None`` selects the null (undated) partition."""
    return f"{table}/{YEAR_COLUMN}={_NULL_PARTITION if year is None else year}"


def in_years(years: Collection[int | None]) -> Column:
    """Build a predicate matching order lines in ``years``; ``None`` matches undated lines."""
    matches_year = F.col(YEAR_COLUMN).isin([year for year in years if year is not None])
    return F.when(F.isnull(YEAR_COLUMN), None in years).otherwise(matches_year)


def describe_table(spark: SparkSession, table: str) -> list[ColumnDescription]:
    """Return the position, name, type, not-null flag and key flag of each table column.

    Only a file footer is read. Parquet has no key constraints, so the key flag is always false.
    """
    return [
        ColumnDescription(
            position,
            field.name,
            field.dataType.simpleString(),
            not field.nullable,
            is_key=False,
        )
        for position, field in enumerate(
            read_with_inferred_schema(spark, table).schema, start=1
        )
    ]


def _overwrite(
    lines: DataFrame, path: str, mode: str, stored_by: Sequence[str]
) -> None:
    writer = storage.overwriting(lines, path).option("partitionOverwriteMode", mode)
    storage.enable_concurrent_writers(lines.sparkSession)
    writer.partitionBy(list(stored_by)).parquet(path)
