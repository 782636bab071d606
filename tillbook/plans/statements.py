"""Run ad hoc SQL queries against the warehouse table."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillbook.errors import StatementRefusedError

VIEW = "sales"

DISCOUNTED_SALES_BY_QUARTER = """
    SELECT order_year, order_quarter, ship_mode,
           count(DISTINCT order_id) AS orders,
           sum(sales) AS revenue,
           sum(profit) AS profit,
           round(avg(CAST(order_to_ship_days AS DECIMAL(22, 12))), 1) AS avg_ship_days
    FROM sales
    WHERE order_year >= :from_year AND discount >= :min_discount
    GROUP BY order_year, order_quarter, ship_mode
"""


def run_statement(
    lines: DataFrame, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL query with ``lines`` registered as the ``sales`` view.

    ``:name`` markers are bound to ``parameters``, never interpolated into the SQL text. Anything
    other than a single query raises ``StatementRefusedError`` before it can take effect.
    """
    lines.createOrReplaceTempView(VIEW)
    spark = lines.sparkSession
    sql_args = dict(parameters or {})
    try:
        # DESCRIBE QUERY accepts only queries, so it validates the statement without executing it.
        spark.sql(f"DESCRIBE QUERY {statement}", args=sql_args)
    except AnalysisException as error:
        raise StatementRefusedError(f"Not a valid read-only query: {error}") from error
    return spark.sql(statement, args=sql_args)
