"""Tests comparing basket analysis with brute-force counts of all combinations."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import column, lines, collect_tuples
from tillbook.customers.baskets import (
    TILE_SIZE,
    find_product_pairs,
    find_frequent_itemsets,
)


def make_basket_lines_df(spark, baskets):
    items = [
        (f"O-{n}", product) for n, basket in enumerate(baskets) for product in basket
    ]
    return lines(
        spark, *[{"order_id": order, "product_id": product} for order, product in items]
    )


def count_frequent_itemsets(baskets, sizes, min_count):
    normalized_baskets = [sorted(set(basket) - {None}) for basket in baskets]
    counts = Counter(
        itemset
        for basket in normalized_baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


def test_pair_counts_are_exact_for_baskets_spanning_multiple_tiles(contrary_spark):
    rng = random.Random(17)
    products = [f"P-{n}" for n in range(6 * TILE_SIZE)]
    sizes = [5 * TILE_SIZE, 3 * TILE_SIZE, TILE_SIZE + 1, TILE_SIZE, *[3] * 40]
    baskets = [rng.sample(products, size) for size in sizes] + [
        [None],
        ["P-1", "P-1", None],
    ]
    pairs = collect_tuples(
        find_product_pairs(make_basket_lines_df(contrary_spark, baskets))
    )
    assert sorted(((a, b), order_count) for a, b, order_count, *_ in pairs) == sorted(
        count_frequent_itemsets(baskets, [2], 2).items()
    )


def test_large_orders_generate_pairs_only_for_shared_products(spark):
    # Generating all product pairs for both orders would produce 900 million rows.
    order_size, num_shared = 30_000, 100
    products_df = spark.range(2 * order_size - num_shared).selectExpr(
        "id", "string(id) AS product_id"
    )
    orders_df = products_df.selectExpr(
        f"explode(array(if(id < {order_size}, 'A', NULL), if(id >= {order_size - num_shared}, 'B', NULL), "
        "product_id)) AS order_id",
        "product_id",
    )
    pairs_df = find_product_pairs(orders_df.dropna())
    assert column(pairs_df, "pair_orders") == [2] * math.comb(num_shared, 2)


def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = random.Random(19)
    baskets = [rng.sample("abcdefghi", rng.randint(1, 5)) for _ in range(56)] + [
        list("abcdef")
    ] * 4
    itemsets_df = find_frequent_itemsets(
        make_basket_lines_df(spark, baskets), min_orders=2, min_support=Fraction(1, 15)
    )
    expected = count_frequent_itemsets(baskets, range(2, 10), 4)
    assert max(map(len, expected)) == 6
    assert sorted(collect_tuples(itemsets_df)) == sorted(
        (",".join(itemset), len(itemset), count, count / 60)
        for itemset, count in expected.items()
    )


def test_rejects_min_orders_below_two(spark):
    with pytest.raises(ValueError, match="at least two"):
        find_product_pairs(make_basket_lines_df(spark, ["ab"]), min_orders=1)
