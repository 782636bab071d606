"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value is validated, then encrypted with a keyed permutation that preserves its format: dates
remain valid, IP addresses keep four octets, and valid card numbers still pass the Luhn check.
The mapping is deterministic and one-to-one across documents, and needs no lookup table or shuffle.
Anyone with the secret key can reverse it. Personal names are not detected.
"""

import re
import string
from collections.abc import Callable
from datetime import date
from functools import partial
from operator import contains

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.blocks import map_texts, select_texts
from tillbook.llm.feistel import Feistel

_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SOCIAL_SECURITY_FIELDS = (
    [*range(1, 666), *range(667, 900)],
    range(1, 100),
    range(1, 10_000),
)
_CHARACTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def _permute_within_classes(
    cipher: Feistel, value: str, classes: tuple[str, ...], tweak: str
) -> str:
    """Permute each character within its class, leaving those outside ``classes`` unchanged."""
    alphabets = [
        next((alphabet for alphabet in classes if c in alphabet), c) for c in value
    ]
    return "".join(cipher.symbols(value, alphabets, tweak))


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), value)


def _luhn_remainder(digits: str) -> int:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(product, 10)) for product in weighted) % 10


def _pseudonymise_email(cipher: Feistel, value: str) -> str:
    """Pseudonymise all but the top-level domain. Case is preserved but does not affect the mapping."""
    mailbox, _, domain = value.encode().lower().decode().rpartition("@")
    host, _, tld = domain.rpartition(".")
    mailbox = _permute_within_classes(cipher, mailbox, _CHARACTER_CLASSES, "mailbox")
    pseudonym = f"{mailbox}@{_permute_within_classes(cipher, host, _CHARACTER_CLASSES, 'host')}.{tld}"
    pairs = zip(value, pseudonym, strict=True)
    return "".join(
        new.upper() if old in string.ascii_uppercase else new for old, new in pairs
    )


def _pseudonymise_secret(cipher: Feistel, value: str) -> str:
    return _permute_within_classes(
        cipher, value, (string.digits, "abcdef", "ABCDEF"), "secret"
    )


def _pseudonymise_iban(cipher: Feistel, value: str) -> str | None:
    def mod97(account: str, check_digits: str) -> int:
        characters = f"{account}{value[:2]}{check_digits}".replace(" ", "")
        return int("".join(str(int(character, 36)) for character in characters)) % 97

    if mod97(value[4:], value[2:4]) != 1 or not "02" <= value[2:4] <= "98":
        return None
    account = _permute_within_classes(
        cipher, value[4:], _CHARACTER_CLASSES, f"iban {value[:2]}"
    )
    return f"{value[:2]}{98 - mod97(account, '00'):02}{account}"


def _pseudonymise_card(cipher: Feistel, value: str) -> str:
    """Preserve the Luhn remainder, so valid numbers stay valid and mistyped ones are also masked."""
    digits = _extract_digits(value)
    payload = _permute_within_classes(cipher, digits[:-1], (string.digits,), "card")
    check_digit = (_luhn_remainder(digits) - _luhn_remainder(f"{payload}0")) % 10
    return _replace_digits(value, f"{payload}{check_digit}")


def _pseudonymise_ssn(cipher: Feistel, value: str) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if not all(map(contains, _SOCIAL_SECURITY_FIELDS, fields)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.symbols(fields, _SOCIAL_SECURITY_FIELDS, "ssn")
    )


def _pseudonymise_phone(cipher: Feistel, value: str) -> str:
    """Replace the last ten digits, so a number maps consistently with or without a country code."""
    digits = _extract_digits(value)
    national_number = _permute_within_classes(
        cipher, digits[-10:], (string.digits,), "phone"
    )
    return _replace_digits(value, digits[:-10] + national_number)


def _pseudonymise_ip_address(cipher: Feistel, value: str) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    ranges = [_OCTETS_BY_DIGITS[len(octet)] for octet in value.split(".")]
    if not all(map(contains, ranges, octets)):
        return None
    return ".".join(map(str, cipher.symbols(octets, ranges, "ip")))


def _pseudonymise_date(order: str, cipher: Feistel, value: str) -> str | None:
    """Pseudonymise a date consistently across formats, zero-padding the day and month."""
    separator = re.search("[^0-9]", value).group()
    fields = dict(zip(order, map(int, value.split(separator)), strict=True))
    try:
        (ordinal,) = cipher.symbols(
            [date(*map(fields.get, "Ymd")).toordinal()], [_DAYS], "date"
        )
    except ValueError:
        return None
    return date.fromordinal(ordinal).strftime(
        separator.join(f"%{field}" for field in order)
    )


# (kind, regex, replacement function) for each format. The first valid match takes precedence.
FORMATS: tuple[tuple[str, str, Callable[[Feistel, str], str | None]], ...] = (
    (
        "email",
        r"(?u:[\w.%+-]){1,64}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    ("secret", r"(?=[A-Fa-f]{0,255}\d)[\dA-Fa-f]{32,256}", _pseudonymise_secret),
    ("iban", r"[A-Z]{2}\d{2}[A-Z\d]{11,30}", _pseudonymise_iban),
    (
        "iban",
        r"[A-Z]{2}\d{2}(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?",
        _pseudonymise_iban,
    ),
    (
        "ip_address",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _pseudonymise_ip_address,
    ),
    ("date", r"\d{4}-\d{2}-\d{2}", partial(_pseudonymise_date, "Ymd")),
    ("date", r"\d{1,2}/\d{1,2}/\d{4}", partial(_pseudonymise_date, "mdY")),
    ("date", r"\d{1,2}\.\d{1,2}\.\d{4}", partial(_pseudonymise_date, "dmY")),
    ("social_security", r"\d{3}-\d{2}-\d{4}", _pseudonymise_ssn),
    (
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymise_phone,
    ),
    ("phone", r"\+\d(?:[ .-]?\d){7,14}", _pseudonymise_phone),
    ("card", r"\d{13,19}", _pseudonymise_card),
    ("card", r"\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})", _pseudonymise_card),
)

# A match must end at a word boundary or just before the time component of an ISO timestamp.
_END_BOUNDARY = r"(?:(?![^\W_])|(?=T[0-9]{2}:))"
_PATTERNS = [re.compile(f"(?a:{pattern}){_END_BOUNDARY}") for _, pattern, _ in FORMATS]
# Every format has a digit or "@" near its start, and none starts in the middle of a word.
_PREFILTER_PATTERN = re.compile("[0-9@]+")
_MAX_LOOKBACK_CHARS = 256
_START_BOUNDARY = re.compile(r"(?<![^\W_])\S")

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII, returning ``doc_id``, ``text``, ``spans`` and ``n_replaced`` for each input row.

    Each span holds a pseudonym's ``kind`` and its ``start`` and ``end`` as code point offsets into
    the output text. Invalid values, such as 30 February, are left unchanged, and null text stays
    null. Only the date component of a timestamp is replaced.
    """
    return _rewrite_documents(docs, Feistel(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymise``. Lossless, except that single-digit days and months are zero-padded."""
    return _rewrite_documents(docs, Feistel(key, inverse=True))


def rewrite(cipher: Feistel, text: str) -> tuple[str, list[dict]]:
    """Replace PII from left to right, returning the new text and the replacement spans."""
    parts, spans = [], []
    input_pos = search_pos = output_pos = 0
    while candidate := _PREFILTER_PATTERN.search(text, search_pos):
        prefix = text[
            max(search_pos, candidate.start() - _MAX_LOOKBACK_CHARS) : candidate.end()
        ].split()[-1]
        search_pos = candidate.end()
        if result := _find_first_valid_match(
            cipher, text, search_pos - len(prefix), search_pos
        ):
            match, kind, pseudonym = result
            start = output_pos + match.start() - input_pos
            output_pos = start + len(pseudonym)
            parts += [text[input_pos : match.start()], pseudonym]
            spans.append({"start": start, "end": output_pos, "kind": kind})
            input_pos = search_pos = match.end()
    return "".join([*parts, text[input_pos:]]), spans


def _find_first_valid_match(
    cipher: Feistel, text: str, start_pos: int, end_pos: int
) -> tuple[re.Match, str, str] | None:
    """Return the first valid match starting in ``[start_pos, end_pos)``, its kind and pseudonym."""
    for boundary in _START_BOUNDARY.finditer(text, start_pos, end_pos):
        for pattern, (kind, _, replace) in zip(_PATTERNS, FORMATS, strict=True):
            match = pattern.match(text, boundary.start())
            if match and (pseudonym := replace(cipher, match.group())):
                return match, kind, pseudonym
    return None


def _rewrite_documents(docs: DataFrame, cipher: Feistel) -> DataFrame:
    if not cipher.key:
        raise ValueError("Pseudonyms need a secret key")

    def rewrite_batch(texts: pa.Array) -> dict:
        has_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN.pattern)
        results = [
            rewrite(cipher, text) for text in texts.filter(has_candidate).to_pylist()
        ]
        spans = [[]] * len(texts)
        for row, (_, row_spans) in zip(
            np.flatnonzero(has_candidate), results, strict=True
        ):
            spans[row] = row_spans
        rewritten = pa.array([text for text, _ in results], texts.type)
        return {
            "text": pc.replace_with_mask(texts, has_candidate, rewritten),
            "spans": spans,
        }

    texts = select_texts(docs, F.isnotnull("text").alias("given"))
    return map_texts(texts, rewrite_batch, f"text string, spans {_SPANS_TYPE}").select(
        "doc_id",
        F.when(F.col("given"), F.col("text")).alias("text"),
        "spans",
        F.size("spans").cast("long").alias("n_replaced"),
    )
