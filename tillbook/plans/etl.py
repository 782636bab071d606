"""The full refresh: clean delivered files, load the warehouse table and check the result.

Every stage replaces its whole output, so a run that stopped anywhere is simply started again.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.changes.line_table import LineTable
from tillbook.cleaning import audit, files, rules
from tillbook.cleaning.derived import with_derived_columns
from tillbook.errors import MissingInputError, UnsafeOutputError, VerificationError
from tillbook.quality import checks, profile
from tillbook.quality.checks import CheckResult
from tillbook.schema import CLEANED_COLUMNS, RAW_LINE_SCHEMA
from tillbook.sources import deliveries, extracts, storage, warehouse
from tillbook.sources.tables import decimals_to_doubles


@dataclass(frozen=True)
class Paths:
    """Output locations shared by the pipeline stages. Reports go to ``<home>/reports``."""

    home: str

    @property
    def extract(self) -> str:
        """Path to the cleaned CSV extract, which is also read by BI tools."""
        return f"{self.home}/cleaned"

    @property
    def rejected(self) -> str:
        """Path to the rejected files and their rejection reasons."""
        return f"{self.home}/rejected"

    @property
    def table(self) -> str:
        """Path to the warehouse table."""
        return f"{self.home}/sales"


@dataclass(frozen=True)
class CleaningOutcome:
    """Counts of rejected files, rows and missing values from a cleaning run."""

    rejected_files: int
    rows: dict[str, int]
    missing_values: dict[str, int]


def clean_deliveries(
    spark: SparkSession, raw_dir: str, paths: Paths, own_export: bool = False
) -> CleaningOutcome:
    """Replace the cleaned extract with the lines of the CSV files in ``raw_folder``.

    Files may differ in encoding and column order, and unusable ones are set aside whole. If the
    folder is an ``own_export`` of ``write_raw_csv``, none of that can occur, and Spark's faster CSV
    reader is used. The counts are observed while the extract is written, at no pass of their own.
    """
    for output in (paths.extract, paths.rejected):
        if storage.paths_overlap(spark, raw_dir, output):
            raise UnsafeOutputError(
                f"{output} must lie apart from the raw files in {raw_dir}"
            )
    if own_export:
        raw = extracts.read_raw_csv(spark, raw_dir, RAW_LINE_SCHEMA)
        rejected_files = 0
    else:
        manifest = deliveries.build_manifest(spark, raw_dir)
        rejected = deliveries.read_parts(files.rejected_files(manifest))
        raw = files.parse_raw_lines(deliveries.read_parts(manifest)).drop("file_id")
        rejected_files = (
            storage.save(rejected, paths.rejected).filter(F.col("part") == 0).count()
        )

    deduplicated = audit.deduplicate_with_counts(raw)
    row_metrics = Observation()
    null_metrics = Observation()
    observed = deduplicated.observe(
        row_metrics, *audit.row_count_aggregates(deduplicated)
    )
    observed = observed.observe(
        null_metrics, *audit.null_count_aggregates(deduplicated)
    )
    cleaned = rules.normalize_types(rules.drop_incomplete(observed.drop("copies")))
    extracts.write_csv(with_derived_columns(cleaned), paths.extract)

    outcome = CleaningOutcome(
        rejected_files=rejected_files,
        rows=row_metrics.get,
        missing_values={
            name: count for name, count in null_metrics.get.items() if count
        },
    )
    storage.save_report(spark, paths.home, "cleaning", asdict(outcome))
    return outcome


def profile_extract(spark: SparkSession, paths: Paths) -> None:
    """Save summary statistics for the extract's five measures, plus a five-row sample."""
    extract = extracts.read_extract(spark, paths.extract)
    reports = {
        "statistics": profile.summary_statistics(extract),
        "sample": profile.sample_rows(extract),
    }
    for name, report_df in reports.items():
        records = [row.asDict() for row in decimals_to_doubles(report_df).collect()]
        storage.save_report(spark, paths.home, name, records)


def load_extract(spark: SparkSession, paths: Paths) -> int:
    """Overwrite the warehouse table with the extract, report its schema and return its row count.

    Raises ``VerificationError`` if the table's row count differs from the number of rows read.
    """
    read_metrics = Observation()
    extract = extracts.read_extract(spark, paths.extract).observe(
        read_metrics, F.count("*").alias("rows")
    )
    row_count = warehouse.load_table(extract, paths.table)
    assert_checks_passed([checks.check_row_count(read_metrics.get["rows"], row_count)])
    columns = [
        column._asdict() for column in warehouse.describe_table(spark, paths.table)
    ]
    storage.save_report(
        spark, paths.home, "load", {"rows": row_count, "columns": columns}
    )
    return row_count


def check_load(spark: SparkSession, paths: Paths) -> list[CheckResult]:
    """Run and report the four data quality checks on the stored extract and table.

    Failed checks are returned rather than raised.
    """
    inputs = {
        f"the cleaned extract at {paths.extract}": extracts.extract_exists(
            spark, paths.extract
        ),
        f"the warehouse table at {paths.table}": storage.exists(spark, paths.table),
    }
    if missing := [name for name, exists in inputs.items() if not exists]:
        raise MissingInputError(
            f"Cannot check the load without {' and '.join(missing)}"
        )

    results = checks.run_all(
        extracts.read_extract_by_header(spark, paths.extract),
        warehouse.read_warehouse(spark, paths.table),
    )
    report = {
        "passed": sum(result.passed for result in results),
        "out_of": len(results),
        "checks": [result._asdict() for result in results],
    }
    storage.save_report(spark, paths.home, "checks", report)
    return results


def assert_checks_passed(results: list[CheckResult]) -> None:
    """Raise ``VerificationError`` listing the failed checks, if there are any."""
    failed = [
        f"{result.check_name} ({result.detail})"
        for result in results
        if not result.passed
    ]
    if failed:
        raise VerificationError(f"Failed checks: {'; '.join(failed)}")


def refresh(
    spark: SparkSession, raw_dir: str, paths: Paths, own_export: bool = False
) -> list[CheckResult]:
    """Run the cleaning, load and validation stages.

    A row count mismatch raises an error. Blank or implausible values originate in the source data,
    so they are only reported and the table stays available.
    """
    clean_deliveries(spark, raw_dir, paths, own_export)
    load_extract(spark, paths)
    return check_load(spark, paths)


def line_table(spark: SparkSession, paths: Paths) -> LineTable:
    """Open or create the merge target for corrections. Each full load starts a new table."""
    initial_lines = warehouse.read_warehouse(spark, paths.table)
    return LineTable.open_or_create(_line_table_root(spark, paths), initial_lines)


def read_current_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the lines used by reports: the latest full load with any merged corrections applied."""
    if not LineTable.exists(spark, root := _line_table_root(spark, paths)):
        return warehouse.read_warehouse(spark, paths.table)
    table = LineTable(spark, root)
    return table.read().select(*CLEANED_COLUMNS).unionByName(table.unkeyed())


def _line_table_root(spark: SparkSession, paths: Paths) -> str:
    return f"{paths.home}/current/{warehouse.get_load_id(spark, paths.table)}"
