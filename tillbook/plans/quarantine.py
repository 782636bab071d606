"""A strict alternative to cleaning: invalid rows are quarantined, never repaired or dropped."""

from pyspark.sql import DataFrame

from tillbook.cleaning.audit import split_bad_rows
from tillbook.errors import VerificationError
from tillbook.sources.storage import save_all, save_report


def quarantine_rows(raw: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/accepted`` and ``<output>/quarantine``, and read back the latter.

    Raises ``VerificationError`` if their combined row count differs from that of ``raw``.
    """
    valid_df, invalid_df = split_bad_rows(raw)
    saved_tables = save_all({"accepted": valid_df, "quarantine": invalid_df}, output)
    counts = {name: df.count() for name, df in saved_tables.items()}
    input_count = raw.count()
    if sum(counts.values()) != input_count:
        raise VerificationError(
            f"{input_count:,} rows were delivered, but stored are {counts}"
        )
    save_report(raw.sparkSession, output, "quarantine", counts)
    return saved_tables["quarantine"]
