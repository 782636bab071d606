"""Parse and normalize headers, missing values, dates, numbers and postal codes in raw orders."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType

# Strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

RAW_DATE_FORMAT = "MM/dd/yyyy"

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"\d\d?/\d\d?/{_YEAR}|{_YEAR}-\d\d-\d\d"
_INTEGER = r"[+-]?\d++"
_MANTISSA = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_NUMBER = rf"{_MANTISSA}(?:[eE]{_INTEGER})?"
# Spark's cast hangs or throws on extreme exponents. Those values are zero or out of range.
_CASTABLE_NUMBER = rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?"
_ZERO_OR_UNDERFLOW_NUMBER = (
    rf"[+-]?(?:0++\.?0*+|\.0++)[eE]{_INTEGER}|{_MANTISSA}[eE]-0*+\d{{5,}}"
)


def standard_name(header: Column) -> Column:
    """Convert a header to a snake_case column name: ``Ship / Mode`` becomes ``ship_mode``."""
    trimmed = F.regexp_replace(header, r"(?U)\A\s+|\s+\z", "")
    underscored = F.regexp_replace(F.lower(trimmed), r"(?U)[\s\-/]+", "_")
    return F.regexp_replace(underscored, r"[^a-z0-9_]", "")


def is_missing(field: str) -> Column:
    """Check whether a field is null or exactly matches a missing-value marker."""
    return F.expr(_is_missing(field))


def null_if_missing(field: str) -> Column:
    """Return the field unchanged, or null if it is missing."""
    return F.expr(f"if({_is_missing(field)}, NULL, {field})")


def is_integer(field: str) -> Column:
    """Check whether a field is an optionally signed integer of any length."""
    return F.expr(_matches_pattern(field, _INTEGER))


def is_number(field: str) -> Column:
    """Check whether a field is a number of any size, with optional decimal point and exponent."""
    return F.expr(_matches_pattern(field, _NUMBER))


def parse(field: str, data_type: DataType) -> Column:
    """Parse a field as a date, decimal or integer; null if it is missing or unparseable."""
    return F.expr(_parse(field, data_type))


def canonicalize(field: str, data_type: DataType) -> Column:
    """Convert a field to its canonical string form, leaving unparseable values unchanged."""
    return F.expr(f"coalesce(string({_parse(field, data_type)}), {field})")


def normalize_postal_code(field: str, width: int = 1) -> Column:
    """Drop a numeric code's decimals and zero-pad it to ``width``; other text is left unchanged.

    A missing code is treated as zero. The default width strips leading zeros: ``00501.0`` gives
    ``501``. A width of 5 gives ``00501``.
    """
    code = F.expr(field)
    digits = F.regexp_extract(
        F.coalesce(code, F.lit("0")), r"\A0*(\d++)(?:\.\d*)?\z", 1
    )
    padding = F.repeat(F.lit("0"), width - F.length(digits))
    return F.when(digits == "", code).otherwise(F.concat(padding, digits))


def _is_missing(field: str) -> str:
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"coalesce({field}, '') IN ({markers})"


def _matches_pattern(field: str, pattern: str) -> str:
    return rf"{field} RLIKE r'\A *(?:{pattern}) *\z'"


def _parse(field: str, data_type: DataType) -> str:
    if isinstance(data_type, DateType):
        return _parse_date(field)
    if isinstance(data_type, DecimalType):
        return _parse_decimal(field, data_type.simpleString())
    return _parse_whole_number(field, data_type.simpleString())


def _parse_date(field: str) -> str:
    year_first = rf"regexp_replace({field}, r'(\d+)/(\d+)/(\d+)', '$3-$1-$2')"
    return f"CASE WHEN {_matches_pattern(field, _DATE)} THEN try_cast({year_first} AS date) END"


def _parse_decimal(field: str, sql_type: str) -> str:
    cast_expr = f"CASE WHEN {_matches_pattern(field, _CASTABLE_NUMBER)} THEN try_cast({field} AS {sql_type}) END"
    zero_expr = f"CASE WHEN {_matches_pattern(field, _ZERO_OR_UNDERFLOW_NUMBER)} THEN cast(0 AS {sql_type}) END"
    return f"coalesce({cast_expr}, {zero_expr})"


def _parse_whole_number(field: str, sql_type: str) -> str:
    rounded = _parse_decimal(field, "decimal(19,0)")
    # Rounding preserves the significant digits if and only if there is no fractional part.
    is_integral = f"{_significant_digits(field)} = {_significant_digits(rounded)}"
    return f"""CASE WHEN {_matches_pattern(field, _INTEGER)} THEN try_cast({field} AS {sql_type})
                    WHEN {is_integral} THEN try_cast({rounded} AS {sql_type}) END"""


def _significant_digits(number: str) -> str:
    return rf"btrim(regexp_replace(string({number}), r'[eE].*|\D', ''), '0')"
