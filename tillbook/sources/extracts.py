"""CSV folders that this library writes: raw exports and the cleaned extract.

Text survives a round trip unchanged, except that empty text comes back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.errors import MissingInputError
from tillbook.functions.notation import RAW_DATE_FORMAT
from tillbook.schema import (
    CLEANED_LINE_SCHEMA,
    ORDER_COLUMNS,
    ORDER_LINE_SCHEMA,
    RAW_HEADERS,
    TEXT,
    build_schema,
)
from tillbook.sources import storage

# Multiline CSV files are not splittable, so cap the records per file to keep reads parallel.
RECORDS_PER_FILE = 100_000

_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with UTF-8 CSV files, each with a header row."""
    storage.overwriting(df, folder).options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or value does not match ``schema``."""
    reader = spark.read.options(
        **_CSV_OPTIONS, **options, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(folder)


def write_raw_csv(lines: DataFrame, folder: str) -> None:
    """Export typed or string order lines with the raw headers, formatting dates as MM/DD/YYYY."""
    date_cols = [name for name, dtype in lines.dtypes if dtype == "date"]
    formatted = lines.withColumns(
        {col: F.date_format(col, RAW_DATE_FORMAT) for col in date_cols}
    )
    write_csv(formatted.select(*ORDER_COLUMNS).toDF(*RAW_HEADERS), folder)


def read_raw_csv(
    spark: SparkSession, folder: str, schema: StructType = ORDER_LINE_SCHEMA
) -> DataFrame:
    """Read ``write_raw_csv`` output using the column names and types in ``schema``."""
    raw_schema = build_schema(
        **{
            header: field.dataType
            for header, field in zip(RAW_HEADERS, schema, strict=True)
        }
    )
    return read_csv(spark, folder, raw_schema, dateFormat=RAW_DATE_FORMAT).toDF(
        *schema.names
    )


def extract_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a data file. An interrupted write leaves none."""
    return (
        storage.exists(spark, path) and storage.count_files(spark.read.text(path)) > 0
    )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned extract under its declared 28-column schema."""
    if not extract_exists(spark, path):
        raise MissingInputError(
            f"There is no cleaned extract at {path}; run the clean job"
        )
    return read_csv(spark, path, CLEANED_LINE_SCHEMA)


def read_extract_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract using the columns in its header; undeclared columns are read as strings."""
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    declared_types = {field.name: field.dataType for field in CLEANED_LINE_SCHEMA}
    schema = build_schema(**{name: declared_types.get(name, TEXT) for name in header})
    return read_csv(spark, path, schema)
