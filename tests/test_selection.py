"""Test percentile selection against percentiles computed from a sorted list."""

import random
from decimal import Decimal

from tillbook.operators.selection import select_percentiles


def test_percentiles_are_exact_for_ties_singletons_and_values_beyond_double_precision(
    spark,
):
    rng = random.Random(5)
    groups = [
        [Decimal(rng.randrange(-500, 90_000)) / 100 for _ in range(2_000)],
        [
            Decimal(10**17) + Decimal(rng.randrange(50) ** 8) / 10_000
            for _ in range(302)
        ],
        [Decimal("-7.5")],
    ]
    rows = [
        (n, v, values.count(v)) for n, values in enumerate(groups) for v in set(values)
    ]
    histogram_df = spark.createDataFrame(
        rows, "`group` int, value decimal(23,4), frequency long"
    )
    actual = select_percentiles(histogram_df.coalesce(2), [0, 25, 50, 100])
    assert len(actual) == 12
    for (group, percentile), value in actual.items():
        sorted_values = sorted(groups[group])
        lower_index, fraction = divmod(
            Decimal(percentile) / 100 * (len(sorted_values) - 1), 1
        )
        low, high = [*sorted_values, 0][int(lower_index) : int(lower_index) + 2]
        assert value == low + (high - low) * fraction
