"""Column expressions for decoding and parsing delivered CSV files.

Spark's CSV reader applies one encoding and one column layout to a whole directory. Both vary
between delivered files, so the files are decoded and split with these expressions instead.

A quote opens a quoted field only at the start of the field, and a backslash is not an escape
character. The patterns use possessive quantifiers to run in linear time on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "utf-8"
LATIN_1 = "latin-1"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = rf'"{_INSIDE_QUOTES}"?+'
_AT_FIELD_START = r"(?<![^,\n])"
_RECORD = rf'(?:[^"\r\n]++|{_AT_FIELD_START}{_QUOTED}|"|\r(?!\n))++'


def encoding_name(is_utf8: Column) -> Column:
    """Return UTF-8 if the whole file is valid UTF-8, otherwise Latin-1, which accepts any byte."""
    return F.when(is_utf8, UTF_8).otherwise(LATIN_1)


def is_utf8(content: Column) -> Column:
    """Return whether ``content`` is entirely valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decode(content: Column, encoding: Column) -> Column:
    """Decode bytes to text without replacing or dropping any characters."""
    as_latin_1 = F.decode(content, "ISO-8859-1")
    return F.when(encoding == UTF_8, content.cast("string")).otherwise(as_latin_1)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark, if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def first_record(text: Column) -> Column:
    """Return the first CSV record, or an empty string if there is none."""
    return F.regexp_extract(text, _RECORD, 0)


def after(text: Column, header: Column) -> Column:
    """Return the text after the first record, which is passed as ``header``."""
    return F.substr(text, F.position(header, text) + F.length(header))


def records(text: Column) -> Column:
    """Split text into CSV records without line terminators, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_record_chunks(text: Column, chunk_size: int) -> Column:
    """Split text at record boundaries into chunks of at most ``chunk_size`` records."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:{_RECORD}(?:\r?\n)*+){{1,{chunk_size}}}+"), 0
    )


def byte_patterns() -> tuple[bytes, bytes]:
    """Return two Python regex patterns for raw bytes that start at a record boundary.

    Both stop at an unclosed quote. The second also stops at the first unquoted newline.
    """
    quote_pattern = rf'{_AT_FIELD_START}"{_INSIDE_QUOTES}"|(?<=[^,\n])"'
    return (
        rf'(?:[^"]++|{quote_pattern})*+'.encode(),
        rf'(?:[^"\n]++|{quote_pattern})*+'.encode(),
    )


def fields(record: Column) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf",((?:{_QUOTED})?+[^,]*+)"), 1
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(field, pattern, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
