"""Full refresh with schema evolution, preserving columns present in only some deliveries."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.cleaning import files
from tillbook.cleaning.derived import with_derived_columns
from tillbook.errors import VerificationError
from tillbook.functions.exact import sum_or_zero
from tillbook.plans import etl
from tillbook.quality import checks
from tillbook.schema import CLEANED_COLUMNS, TEXT, quoted, build_schema
from tillbook.sources import deliveries, extracts, storage, warehouse
from tillbook.sources.tables import create_local_dataframe

STANDARD_COLUMNS = ("file_id", *CLEANED_COLUMNS)
# Exceeding this limit indicates that data rows are being parsed as headers.
MAX_EXTRA_COLUMNS = 5_000


def load_with_extra_columns(raw_files: DataFrame, paths: etl.Paths) -> DataFrame:
    """Clean each file independently, load them all via an extract and return the stored table.

    Each non-standard column in an accepted header is added to the table as a string column. Raises
    ``VerificationError`` if the table's row count differs from the number written to the extract.
    """
    whole_files = deliveries.as_single_parts(raw_files)
    storage.save(files.rejected_files(whole_files, files.MONEY_COLUMNS), paths.rejected)
    valid_df = files.deduplicate_per_file(
        deliveries.split_into_parts(raw_files)
    ).filter("is_complete")
    extras = F.map_from_entries("extras")
    lines = with_derived_columns(valid_df).select(
        *STANDARD_COLUMNS,
        *[
            F.try_element_at(extras, F.lit(name)).alias(name)
            for name in _collect_extra_column_names(whole_files)
        ],
    )
    write_metrics = Observation()
    extracts.write_csv(
        lines.observe(write_metrics, F.count("*").alias("rows")), paths.extract
    )
    extract = extracts.read_csv(raw_files.sparkSession, paths.extract, lines.schema)
    row_count = warehouse.load_table(extract, paths.table)
    etl.assert_checks_passed(
        [checks.check_row_count(write_metrics.get["rows"], row_count)]
    )
    return warehouse.read_with_inferred_schema(raw_files.sparkSession, paths.table)


def profile_columns(table: DataFrame) -> DataFrame:
    """Count rows and files with non-null values per column, with min and max for extra columns."""
    value_exprs = [
        F.when(
            F.isnotnull(quoted(name)),
            "" if name in STANDARD_COLUMNS else F.col(quoted(name)),
        )
        for name in table.columns
    ]
    file_stats = (
        table.select(
            "file_id", F.posexplode(F.array(*value_exprs)).alias("place", "value")
        )
        .groupBy("place", "file_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("value").alias("filled"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .withColumn("column_name", F.get(F.lit(table.columns), "place"))
    )
    names_df = create_local_dataframe(
        table.sparkSession, zip(table.columns), build_schema(column_name=TEXT)
    )
    is_extra = ~F.col("column_name").isin(*STANDARD_COLUMNS)
    return (
        file_stats.unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            is_extra.alias("is_extra"),
            sum_or_zero("lines").alias("table_rows"),
            sum_or_zero("filled").alias("filled_rows"),
            F.count_if(F.col("filled") > 0).alias("filled_files"),
            F.when(is_extra, F.min("lowest")).alias("min_value"),
            F.when(is_extra, F.max("highest")).alias("max_value"),
        )
    )


def _collect_extra_column_names(whole_files: DataFrame) -> list[str]:
    accepted = files.with_header_validation(whole_files, files.MONEY_COLUMNS).filter(
        F.isnull("reason")
    )
    names_df = accepted.select(
        F.explode(F.array_except("names", F.lit(list(STANDARD_COLUMNS))))
    )
    name_rows = names_df.distinct().take(MAX_EXTRA_COLUMNS + 1)
    if len(name_rows) > MAX_EXTRA_COLUMNS:
        raise VerificationError(
            f"The headers name more than {MAX_EXTRA_COLUMNS:,} extra columns"
        )
    return sorted(name for (name,) in name_rows)
