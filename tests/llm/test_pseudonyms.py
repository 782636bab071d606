"""Tests for format-preserving, consistent, reversible pseudonyms. Keys and PII are synthetic."""

import re
from datetime import date, datetime

import pytest

from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    make_docs_df,
    make_edge_case_rows,
    read_parquet_rows,
)
from tests.support import assert_same_rows, collect_tuples
from tillbook.llm import pseudonyms, queries
from tillbook.llm.feistel import Feistel

KEY = b"made-up test key"
VALUES = {
    "Ada.Quill_7@mail3.example.com": "email",
    "ada@example.org": "email",
    "0123456789abcdef0123456789ABCDEF01234567": "secret",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "192.0.2.17": "ip_address",
    "2020-02-29": "date",
    "02/29/2020": "date",
    "29.02.2020": "date",
    "123-45-6789": "social_security",
    "+1 (555) 555-0100": "phone",
    "(555) 555-0100": "phone",
    "+44 20 7946 0958": "phone",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
}


def pseudonymise_value(value, key=KEY):
    return pseudonyms.rewrite(Feistel(key), value)[0]


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", value)))


def passes_luhn(number):
    doubled = "".join(str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(number)))
    return sum(map(int, doubled)) % 10 == 0


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_feistel_is_invertible_permutation_without_fixed_points(size):
    permuted = [Feistel(KEY).number(value, size, "test") for value in range(size)]
    assert [
        Feistel(KEY, inverse=True).number(i, size, "test") for i in permuted
    ] == list(range(size))
    assert sorted(permuted) == list(range(size))
    assert size == 1 or all(output != value for value, output in enumerate(permuted))


@pytest.mark.parametrize(
    "setting", ["{}", 'é token = "{}"### x', "see:{}.", "a\n{},{}!!"]
)
@pytest.mark.parametrize(("value", "kind"), VALUES.items())
def test_pseudonym_preserves_format_and_is_consistent_across_contexts(
    value, kind, setting
):
    pseudonym = pseudonymise_value(value)
    assert shape(pseudonym) == shape(value)
    assert (
        len({value, pseudonym, pseudonymise_value(value, b"another made-up key")}) == 3
    )
    text, spans = pseudonyms.rewrite(Feistel(KEY), setting.format(value, value))
    assert text == setting.format(pseudonym, pseudonym)
    assert {(text[span["start"] : span["end"]], span["kind"]) for span in spans} == {
        (pseudonym, kind)
    }
    assert pseudonyms.rewrite(Feistel(KEY, inverse=True), text)[0] == setting.format(
        value, value
    )


def test_pseudonyms_match_across_formats_and_preserve_checksum_validity():
    pseudonymised_date = date.fromisoformat(pseudonymise_value("2020-02-09"))
    assert (
        datetime.strptime(pseudonymise_value("2/9/2020"), "%m/%d/%Y").date()
        == pseudonymised_date
    )
    assert pseudonymise_value("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymise_value("4111111111111111")
    assert (
        pseudonymise_value("+1 (555) 555-0100")
        == f"+1 {pseudonymise_value('(555) 555-0100')}"
    )
    assert pseudonymise_value("ADA@EXAMPLE.ORG").lower() == pseudonymise_value(
        "ada@example.org"
    )
    assert passes_luhn(pseudonymise_value("4111111111111111"))
    assert not passes_luhn(pseudonymise_value("4111111111111112"))


@pytest.mark.parametrize(
    "time", ["T10:15", "T10:15:00.250Z", "T10:15:00+01:00", " 10:15:00"]
)
def test_replaces_date_part_of_timestamp(time):
    pseudonym = pseudonymise_value(f"2020-02-29{time}")
    assert pseudonym == pseudonymise_value("2020-02-29") + time
    assert (
        pseudonyms.rewrite(Feistel(KEY, inverse=True), pseudonym)[0]
        == f"2020-02-29{time}"
    )


@pytest.mark.parametrize(
    "text",
    [
        "CC BY-NC 4.0.",
        "2021-02-30",
        "1.2.3.4.5",
        "300.1.1.1",
        "000-12-3456",
        "a @ b, 1999",
    ],
)
def test_values_failing_validation_are_unchanged(text):
    assert pseudonyms.rewrite(Feistel(KEY), text) == (text, [])


def test_preserves_edge_case_rows_and_detects_pii_at_end_of_long_text(spark):
    long_text = "word " * 600_000
    rows = [*make_edge_case_rows(), (99, f"{long_text}192.0.2.17", None)]
    result_df = pseudonyms.pseudonymise(make_docs_df(spark, rows), KEY).drop("spans")
    unchanged_rows = [(doc_id, text, 0) for doc_id, text, _ in make_edge_case_rows()]
    assert_same_rows(
        collect_tuples(result_df),
        [*unchanged_rows, (99, long_text + pseudonymise_value("192.0.2.17"), 1)],
    )
    with pytest.raises(ValueError, match="key"):
        pseudonyms.pseudonymise(documents(spark, []), b"")


def test_corpus_pii_is_replaced_and_restored_with_key(spark, medium_dir):
    session = spark.newSession()
    session.conf.set(queries.PSEUDONYM_KEY_SETTING, KEY.decode())
    pseudonymised_df = queries.pseudonymised_texts(session, medium_dir)
    pseudonymised_by_id = index_by_doc_id(pseudonymised_df)
    restored_by_id = index_by_doc_id(pseudonyms.restore(pseudonymised_df, KEY))
    pii_pattern = re.compile(
        r"\d\d@\S+|\d{16}|\d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-fA-F]{40}"
    )
    for doc in read_parquet_rows(medium_dir):
        pii_values, row = (
            pii_pattern.findall(doc["text"]),
            pseudonymised_by_id[doc["doc_id"]],
        )
        assert not any(value in row["text"] for value in pii_values)
        assert bool(pii_values) == (row["text"] != doc["text"])
        assert restored_by_id[doc["doc_id"]]["text"] == doc["text"]
