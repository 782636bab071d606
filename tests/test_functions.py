"""Test rounding, raw value parsing and hashing against hand-computed or exact Fraction results."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType

from tests.support import collect_tuples
from tillbook.functions import notation
from tillbook.functions.exact import percent, divide_exact, divide_per_row
from tillbook.functions.hashing import fingerprint, row_hash
from tillbook.schema import MONEY, TEXT, build_schema
from tillbook.sources.tables import create_local_dataframe


def applied(spark, expression, texts):
    df = create_local_dataframe(spark, zip(texts), build_schema(text=TEXT))
    return dict(collect_tuples(df.select("text", expression)))


def round_half_away_from_zero(value, places):
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(-magnitude if value < 0 else magnitude, 10**places)


@pytest.fixture(scope="module")
def divisions(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-999, 999), rng.choice([-8, -3, 2, 7, 16, 200]))
        for _ in range(500)
    ]
    # Use totals so large that one cent moves the quotient less than 1e-15 from a rounding tie.
    midpoints = [
        Decimal(midpoint) for midpoint in ("2.5", "-0.35", "0.125", "-0.135", "0.00025")
    ]
    pairs += [
        (int(midpoint * 10**17) + offset, 10**15)
        for midpoint in midpoints
        for offset in (-1, 0, 1)
    ]
    rows = [(Decimal(cents).scaleb(-2), divisor) for cents, divisor in pairs]
    return create_local_dataframe(
        spark, rows, build_schema(n=DecimalType(38, 2), d=LongType())
    )


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_divide_exact_avoids_double_rounding(divisions, places):
    quotient_cols = [
        divide_exact("n", "d", places),
        divide_exact("n", "d", places, half_even=True),
    ]
    for n, d, half_up, half_even in collect_tuples(
        divisions.select("n", "d", *quotient_cols).toDF(*"ndae")
    ):
        assert Fraction(half_up) == round_half_away_from_zero(Fraction(n) / d, places)
        assert Fraction(half_even) == round(Fraction(n) / d, places)


def test_division_is_exact_for_integer_inputs(spark):
    operands_df = spark.range(-1_000, 1_000).selectExpr(
        "id AS n", "explode(array(7, 12, 4000)) AS d"
    )
    result_df = operands_df.select("*", divide_exact("n", "d", 1), percent("n", "d"))
    for n, d, quotient, percentage in collect_tuples(result_df):
        assert Fraction(quotient) == round_half_away_from_zero(Fraction(n, d), 1)
        assert Fraction(percentage) == round_half_away_from_zero(
            Fraction(100 * n, d), 2
        )


@pytest.mark.parametrize("session", ["spark", "contrary_spark"])
@pytest.mark.parametrize("places", [2, 4])
def test_divide_per_row_is_exact_for_ties_and_all_magnitudes(request, session, places):
    rng = random.Random(places)

    def random_cents():
        return rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(1, 18))

    pairs = [(random_cents(), random_cents()) for _ in range(5000)]
    for factor in (1, 7, 10**6, 10**12):
        numerators = [
            (odd * factor + offset)
            for odd in range(-99, 100, 2)
            for offset in (-1, 0, 1)
        ]
        pairs += [(cents, 2 * factor * 10**places) for cents in numerators]
    rows = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in pairs]
    rows += [(None, Decimal(1)), (Decimal(1), None), (Decimal(1), Decimal(0))]
    df = create_local_dataframe(
        request.getfixturevalue(session), rows, build_schema(n=MONEY, d=MONEY)
    )
    for n, d, actual in collect_tuples(
        df.withColumn("found", divide_per_row("n", "d", places))
    ):
        is_defined = n is not None and d
        assert actual == (
            round(Fraction(n) / Fraction(d), places) if is_defined else None
        )


def test_division_by_zero_returns_null(divisions):
    assert set(collect_tuples(divisions.select(percent("n", "d - d")))) == {(None,)}


def test_parses_dates(spark):
    expected_date = date(2021, 1, 5)
    valid = dict.fromkeys(
        ["01/05/2021", "1/5/2021", "2021-01-05", "  1/5/2021 "], expected_date
    )
    valid |= {"2/29/2020": date(2020, 2, 29), "1/1/0001": date(1, 1, 1)}
    invalid = [
        "2/29/2021",
        "13/1/2021",
        "1/5/21",
        "2021-1-5",
        "2021",
        "2021-01-05 10:00",
    ]
    invalid += ["2021-01-05\n", "\t1/5/2021", "1/1/0000", "1/5/20211", " ", None]
    expected = valid | dict.fromkeys(invalid)
    assert applied(spark, notation.parse("text", DateType()), expected) == expected


def test_parses_amounts(spark):
    valid = {
        "1.": "1",
        ".5": "0.5",
        " +1.5E1 ": "15",
        "0.005": "0.01",
        "-0.005": "-0.01",
    }
    valid |= {
        "0e99": "0",
        "1e-999999999": "0",
        "9999999999999999.99": "9999999999999999.99",
    }
    invalid = [
        "9999999999999999.995",
        "1e2147483647",
        "$1",
        "1,5",
        "1 5",
        "1\n",
        "Infinity",
    ]
    invalid += [".", "-", "1e", "1d", "١٢", " ", None]
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(invalid)
    assert applied(spark, notation.parse("text", MONEY), expected) == expected


def test_parses_integers(spark):
    valid = {" +07 ": 7, "2.0": 2, "-0.0": 0, "1.5e1": 15, "1200e-2": 12}
    valid[f"{2**63 - 1}.0"] = 2**63 - 1
    invalid = [
        "2.5",
        "0.1",
        "2." + "0" * 40 + "1",
        "15e-1",
        str(2**63),
        "1e19",
        "1e-99999",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert applied(spark, notation.parse("text", LongType()), expected) == expected


def test_missing_markers_match_exactly(spark):
    expected = {
        None: True,
        "": True,
        "N/A": True,
        "-1.#IND": True,
        " NA": False,
        "Null": False,
    }
    assert applied(spark, notation.is_missing("text"), expected) == expected


def test_normalizes_postal_codes(spark):
    codes = [None, "00501", "10024.0", "00000", "1234567", "12345-6789", " 501"]
    stripped = applied(spark, notation.normalize_postal_code("text"), codes)
    padded = applied(spark, notation.normalize_postal_code("text", width=5), codes)
    assert [stripped[code] for code in codes] == ["0", "501", "10024", "0", *codes[4:]]
    assert [padded[code] for code in codes] == [
        "00000",
        "00501",
        "10024",
        "00000",
        *codes[4:],
    ]


def test_standardizes_column_names(spark):
    expected = {
        "Sub-Category": "sub_category",
        " Ship / Mode\t": "ship_mode",
        "Profit (%)": "profit_",
        "Order\N{NO-BREAK SPACE}ID": "order_id",
        "Größe": "gre",
        "#": "",
    }
    assert applied(spark, notation.standard_name(F.col("text")), expected) == expected


@pytest.mark.parametrize("digest", [row_hash, fingerprint])
def test_row_hashes_distinguish_nulls_and_field_boundaries(spark, digest):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = create_local_dataframe(spark, rows, build_schema(x=TEXT, y=TEXT))
    assert len(set(collect_tuples(df.select(digest(["x", "y"]))))) == len(rows)
