"""Run the statements of a user-supplied SQL script in order against the warehouse table."""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
)

from tillbook.errors import StatementFailedError
from tillbook.operators.ordered import with_row_number
from tillbook.plans.statements import VIEW
from tillbook.schema import TEXT, quoted, build_schema
from tillbook.sources.storage import materialize, save
from tillbook.sources.tables import create_local_dataframe

LOSSES_BY_YEAR_AND_REGION = """
    -- Where do we lose money; and when?
    CREATE OR REPLACE TEMPORARY VIEW losses AS SELECT * FROM sales WHERE profit < 0;

    SELECT order_year, count(DISTINCT order_id) AS orders, sum(profit) AS profit
    FROM losses GROUP BY order_year ORDER BY order_year NULLS FIRST;

    SELECT region, count(*) AS lines FROM losses GROUP BY region ORDER BY region NULLS FIRST;

    /* For comparison; the whole table. */
    SELECT 'all; -- lines' AS note, count(*) AS lines FROM sales;
"""

POSITION_COLUMN = "_position"
CELL_SCHEMA = build_schema(
    statement_number=IntegerType(),
    position=LongType(),
    column_name=TEXT,
    text_value=TEXT,
    number_value=DoubleType(),
)

# Match the constructs in which a semicolon is not a delimiter: line comments, raw and regular
# string literals, quoted identifiers, and block comments (opening marker only).
_TOKEN = re.compile(
    r"""--[^\n]*|\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|/\*|\S""",
    re.DOTALL,
)


class StatementResult(NamedTuple):
    """The saved result set of one statement.

    ``columns`` holds the original column names. ``rows`` has those columns, renamed where needed
    to make them unique, plus ``POSITION_COLUMN``.
    """

    statement_number: int
    columns: list[str]
    rows: DataFrame


def split_statements(script: str) -> Iterator[str]:
    """Split a script on semicolons outside comments and quotes, skipping empty statements."""
    start, offset, has_content = 0, 0, False
    while token := _TOKEN.search(script, offset):
        offset = token.end()
        if token.group() == ";":
            yield from [script[start : token.start()]] * has_content
            start, has_content = offset, False
        elif token.group() == "/*" and (
            comment_end := _find_comment_end(script, offset)
        ):
            offset = comment_end
        elif not token.group().startswith("--"):
            has_content = True
    yield from [script[start:]] * has_content


def run_script(lines: DataFrame, script: str, output: str) -> list[StatementResult]:
    """Register ``lines`` as the ``sales`` view, run each statement and save any result sets.

    Each result set is written to ``<output>/statement-<number>`` before the next statement starts.
    The first failure raises ``StatementFailedError``, and no later statement runs.
    """
    lines.createOrReplaceTempView(VIEW)
    results = []
    for number, statement in enumerate(split_statements(script), start=1):
        try:
            result_df = lines.sparkSession.sql(statement)
            if result_df.columns:
                saved_df = save(
                    _with_row_position(result_df), f"{output}/statement-{number}"
                )
                results.append(StatementResult(number, result_df.columns, saved_df))
        except (PySparkException, Py4JJavaError) as error:
            raise StatementFailedError(f"Statement {number} failed: {error}") from error
    return results


def unpivot_results(
    spark: SparkSession, results: Sequence[StatementResult]
) -> DataFrame:
    """Unpivot result sets with arbitrary schemas into one DataFrame with a row per cell."""

    def build_cell(name: str, field: StructField) -> Column:
        def value_if_type(dtype: type) -> Column:
            return (
                F.col(quoted(field.name))
                if isinstance(field.dataType, dtype)
                else F.lit(None)
            )

        return F.struct(
            F.lit(name).alias("column_name"),
            value_if_type(StringType).cast("string").alias("text_value"),
            value_if_type(NumericType).cast("double").alias("number_value"),
        )

    unpivoted_dfs = [
        result.rows.select(
            F.lit(result.statement_number).alias("statement_number"),
            F.col(POSITION_COLUMN).alias("position"),
            F.inline(F.array(*map(build_cell, result.columns, result.rows.schema))),
        )
        for result in results
    ]
    return reduce(
        DataFrame.union, unpivoted_dfs, create_local_dataframe(spark, [], CELL_SCHEMA)
    )


def _with_row_position(df: DataFrame) -> DataFrame:
    """Add each row's position in the result set, since saved files do not preserve row order."""
    positional_names = [f"c{index}" for index in range(len(df.columns))]
    renamed_df = df.toDF(*positional_names)
    writable_exprs = [
        f"string({c}) AS {c}" if dtype == "void" else c
        for c, dtype in renamed_df.dtypes
    ]
    indexed_df = renamed_df.selectExpr(
        *writable_exprs, "monotonically_increasing_id() AS arrival"
    )
    numbered_df = with_row_number(
        materialize(indexed_df, "answer"), POSITION_COLUMN, ["arrival"]
    )
    lowercase_names = [name.lower() for name in df.columns]
    unique_names = [
        name if lowercase_names.index(name.lower()) == index else f"{name}_{index + 1}"
        for index, name in enumerate(df.columns)
    ]
    return numbered_df.select(*positional_names, POSITION_COLUMN).toDF(
        *unique_names, POSITION_COLUMN
    )


def _find_comment_end(script: str, offset: int) -> int | None:
    """Find the end of a block comment opened before ``offset``, handling nested comments."""
    depth = 1
    for delimiter in re.compile(r"/\*|\*/").finditer(script, offset):
        depth += 1 if delimiter.group() == "/*" else -1
        if not depth:
            return delimiter.end()
    return None
