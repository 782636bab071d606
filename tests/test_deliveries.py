"""Tests that parsing of delivered files matches Python's csv module. Malformed files are synthetic."""

import csv
import gzip
import io
import random
import re

import pytest

from tests.support import (
    assert_same_rows,
    column,
    make_delivered_files_df,
    collect_tuples,
)
from tillbook.cleaning import files
from tillbook.errors import MissingInputError
from tillbook.sources import deliveries

COLUMNS = ("city", "state", "region")


def generate_malformed_csv(rng, num_tokens):
    """Generate CSV with random quotes, delimiters and newlines, including stray and unclosed quotes."""
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "a", "é", " ", "\\"]
    return "\nCity,State,Region\n" + "".join(rng.choices(tokens, k=num_tokens)) + "\n"


def expected_rows(text):
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [
        tuple(field or None for field in [*record, "", ""][:3]) for record in records
    ]


def read(parts_df):
    return collect_tuples(files.parse_raw_lines(parts_df).select(*COLUMNS))


def test_files_in_table_are_split_at_record_boundaries(spark):
    rng = random.Random(11)
    texts = [generate_malformed_csv(rng, 200) for _ in range(30)]
    contents = [
        text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"])) for text in texts
    ]
    parts_df = deliveries.split_into_parts(
        make_delivered_files_df(spark, *contents), records_per_part=4
    )
    assert parts_df.count() > 2 * len(texts)
    assert_same_rows(
        read(parts_df), [row for text in texts for row in expected_rows(text)]
    )


def read_folder_parts(spark, folder, block_bytes=deliveries.BLOCK_BYTES):
    return deliveries.read_parts(
        deliveries.build_manifest(spark, str(folder), block_bytes)
    )


@pytest.mark.parametrize("block_bytes", [5, 70])
def test_large_files_are_read_in_blocks_with_records_intact(
    spark, tmp_path, block_bytes
):
    rng = random.Random(13)
    texts = {"utf-8": 3_000, "utf-8-sig": 3_000, "latin-1": 3_000, "cp1252": 20}
    texts = {
        encoding: generate_malformed_csv(rng, num_tokens)
        for encoding, num_tokens in texts.items()
    }
    for encoding, text in texts.items():
        (tmp_path / f"{encoding} export.csv").write_bytes(text.encode(encoding))

    parts_df = read_folder_parts(spark, tmp_path, block_bytes)
    assert parts_df.count() > 100
    assert_same_rows(
        read(parts_df), [row for text in texts.values() for row in expected_rows(text)]
    )


@pytest.mark.parametrize("block_bytes", [1, 4, 10_000])
def test_parsed_rows_are_independent_of_block_size(spark, tmp_path, block_bytes):
    cities_by_content = {
        b"City\nx\ny\r": ["x", "y\r"],
        b'City\nx\n"open': ["open", "x"],
        b"\xef\xbb\xbf City\n\xe9\n": [None],
        b'\xef\xbb\xbf"City\n"\n\xef\xbb\xbfx\n': ["\ufeffx"],
        "City\né\nplain\n".encode() + b"\xe9": ["plain", "Ã©", "é"],
        b"\n" * 50 + b"City\nlate": ["late"],
        gzip.compress(b"City\npacked\n", mtime=0): [],
    }
    for index, content in enumerate(cities_by_content):
        (tmp_path / f"{index}.csv.gz").write_bytes(content)
    expected = [
        (city, None, None) for cities in cities_by_content.values() for city in cities
    ]
    assert_same_rows(read(read_folder_parts(spark, tmp_path, block_bytes)), expected)
    assert_same_rows(
        read(
            deliveries.split_into_parts(
                make_delivered_files_df(spark, *cities_by_content)
            )
        ),
        expected,
    )


def test_reading_files_shuffles_only_byte_ranges(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("City\nAshby\n")
    files.parse_raw_lines(read_folder_parts(spark, tmp_path, block_bytes=4)).explain(
        "formatted"
    )
    (exchange_input,) = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert not re.search("content|text|body", exchange_input)


def test_hidden_data_files_are_rejected_and_markers_ignored(spark, tmp_path):
    for name in ("a.csv", "_b.csv", ".c.csv", "_SUCCESS", ".a.csv.crc"):
        (tmp_path / name).write_text(f"City\n{name}\n")
    manifest_df = deliveries.build_manifest(spark, str(tmp_path))
    assert column(
        files.parse_raw_lines(deliveries.read_parts(manifest_df)), "city"
    ) == ["a.csv"]
    assert sorted(
        collect_tuples(files.rejected_files(manifest_df).select("file_id", "reason"))
    ) == [(f"{tmp_path}/{name}", "hidden file name") for name in (".c.csv", "_b.csv")]


def test_long_fields_are_not_truncated(spark):
    city = 'a "b",\n' * 100_000
    content = 'City\n"{}"\n'.format(city.replace('"', '""')).encode()
    assert read(
        deliveries.split_into_parts(make_delivered_files_df(spark, content))
    ) == [(city, None, None)]


def test_landed_files_are_byte_identical_and_invalid_files_are_reported(
    spark, tmp_path
):
    contents = [
        b"Sales\n\xff\r\n",
        b"",
        b"\n\n",
        b"Sales,%\n1,2",
        b"Order ID,order-id\n",
    ]
    landing_dir = tmp_path / "landing zone"
    assert deliveries.land_files(
        make_delivered_files_df(spark, *contents), str(landing_dir)
    ) == len(contents)
    assert [path.read_bytes() for path in sorted(landing_dir.iterdir())] == contents

    rejected_df = files.rejected_files(
        read_folder_parts(spark, landing_dir), ["profit"]
    )
    assert sorted(
        collect_tuples(rejected_df.select(deliveries.landed_file_id(), "reason"))
    ) == [
        (1, "lacks profit"),
        (2, "no header"),
        (3, "no header"),
        (4, "empty column name"),
        (5, "repeated column name"),
    ]


def test_missing_folder_raises_error_with_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_folder_parts(spark, tmp_path / "nowhere")


def test_deduplication_compares_extra_fields_individually(spark):
    content = b"Sales,Profit,A,B\n1,1,x;b=y,\n1,1,x,y\n1.0,1,x,y\n1,1,NA,\n"
    cleaned_df = files.clean_per_file(
        deliveries.split_into_parts(make_delivered_files_df(spark, content))
    )
    assert_same_rows(
        collect_tuples(cleaned_df.select("extra_fields", "postal_code")),
        [("a=x;b=y", None), ("a=x;b=y", None), (None, None)],
    )
