"""Market basket analysis. A basket is the set of products in an order and can be any size."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.functions.exact import ratio
from tillbook.sources.storage import IterationCheckpointer, materialize

# Baskets with more products than this are "wide" and are split into tiles of roughly this size.
TILE_SIZE = 64


@dataclass(frozen=True)
class _Baskets:
    """``items`` has one row per order and product; ``wide`` has the size of each wide basket."""

    items: DataFrame
    wide: DataFrame
    count: int


def find_product_pairs(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with their lift."""
    baskets = _build_baskets(lines)
    lift = ratio(
        f"double(pair_orders) * {baskets.count}", "double(orders_a) * orders_b"
    )
    return _count_frequent_pairs(baskets, min_orders).withColumn("lift", lift)


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return itemsets of two or more products that meet both ``min_orders`` and ``min_support``.

    Itemsets grow by one product per iteration. Within a basket, a frequent itemset is only extended
    by products that form a frequent pair with all its members, which avoids enumerating every
    subset of the basket.
    """
    baskets = _build_baskets(lines)
    min_count = max(min_orders, math.ceil(baskets.count * min_support))
    pairs = materialize(_count_frequent_pairs(baskets, min_count), "pairs")
    products = F.array("product_a", "product_b").alias("products")
    frequent_itemsets = [pairs.select(products, F.col("pair_orders").alias("orders"))]

    # The arrays below contain only frequent products, so their length is bounded by the mean basket
    # size divided by the support, regardless of the order count or the largest order's size.
    partners = pairs.groupBy(F.col("product_a").alias("product_id")).agg(
        F.collect_list("product_b").alias("partners")
    )
    paired_products = pairs.select(F.explode(products).alias("product_id")).distinct()
    empty_itemsets = (
        baskets.items.join(paired_products, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("open"))
        .groupBy("open")
        .agg(F.count("*").alias("orders"))
        .withColumn("products", F.array().cast("array<string>"))
    )
    partners = materialize(partners, "partners")
    current_itemsets = _extend_itemsets(
        _extend_itemsets(empty_itemsets, partners), partners
    )
    checkpointer = IterationCheckpointer("candidates")
    while not frequent_itemsets[-1].isEmpty():
        candidates = checkpointer.store(_extend_itemsets(current_itemsets, partners))
        support_counts = candidates.groupBy("products").agg(
            F.sum("orders").alias("orders")
        )
        frequent_itemsets.append(
            materialize(support_counts.filter(F.col("orders") >= min_count), "sets")
        )
        current_itemsets = candidates.join(
            frequent_itemsets[-1], "products", "left_semi"
        )

    return reduce(DataFrame.union, frequent_itemsets).select(
        F.array_join("products", ",").alias("products"),
        F.size("products").alias("set_size"),
        "orders",
        ratio("orders", str(baskets.count)).alias("support"),
    )


def _extend_itemsets(itemsets: DataFrame, partners: DataFrame) -> DataFrame:
    """Extend itemsets by each candidate in ``open``, then prune ``open`` to its pair partners."""
    return (
        itemsets.withColumn("product_id", F.explode("open"))
        .join(partners, "product_id", "left")
        .select(
            F.array_append("products", F.col("product_id")).alias("products"),
            F.array_intersect("open", "partners").alias("open"),
            "orders",
        )
    )


def _build_baskets(lines: DataFrame) -> _Baskets:
    items = materialize(
        lines.select("order_id", "product_id").dropna().distinct(), "items"
    )
    observation = Observation()
    sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    sizes = sizes.observe(observation, F.count("*").alias("baskets"))
    wide_baskets = materialize(sizes.filter(F.col("size") > TILE_SIZE), "wide-baskets")
    return _Baskets(items, wide_baskets, observation.get["baskets"])


def _count_frequent_pairs(baskets: _Baskets, min_orders: int) -> DataFrame:
    """Return exact pair and per-product counts for pairs in at least ``min_orders`` baskets.

    Infrequent products are pruned first. A prefix filter then excludes each product from pair
    generation in its largest wide basket (``home``). A pair that occurs in two baskets is still
    generated from the smaller one, and the skipped basket is checked afterwards. A very large
    order therefore only generates pairs among products it shares with even larger orders.
    """
    if min_orders < 2:
        raise ValueError(f"A pair has to be in at least two orders, not {min_orders}")
    items = baskets.items.join(baskets.wide, "order_id", "left").withColumn(
        "wide_basket", F.when(F.isnotnull("size"), F.struct("size", "order_id"))
    )
    wide_items = items.dropna(subset="size").select("product_id", "wide_basket")
    largest_baskets = wide_items.groupBy("product_id").agg(
        F.max("wide_basket").alias("home")
    )
    frequent_products = (
        baskets.items.groupBy("product_id").count().filter(F.col("count") >= min_orders)
    )
    products = materialize(
        frequent_products.join(largest_baskets, "product_id", "left"), "products"
    )

    prefix_items = items.join(products, "product_id").filter(
        "wide_basket IS NULL OR wide_basket < home"
    )
    candidates = (
        _generate_pairs_by_tile(prefix_items)
        .groupBy("product_a", "product_b")
        .count()
        .join(products.toDF("product_a", "orders_a", "home_a"), "product_a")
        .join(products.toDF("product_b", "orders_b", "home_b"), "product_b")
    )
    # Only the smaller of the two skipped baskets can contain both products, and neither can if
    # one product has a null ``home``.
    in_skipped_basket = F.expr(
        """wide_basket = least(home_a, home_b)
           AND product_id = if(home_a < home_b OR home_b IS NULL, product_b, product_a)"""
    )
    return (
        candidates.join(wide_items, in_skipped_basket, "left")
        .withColumn(
            "pair_orders", F.col("count") + F.isnotnull("wide_basket").cast("int")
        )
        .filter(F.col("pair_orders") >= min_orders)
        .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
    )


def _generate_pairs_by_tile(items: DataFrame) -> DataFrame:
    """Generate each basket's product pairs, exploding at most two tiles per row."""
    tile_count = F.coalesce(F.ceil(F.col("size") / TILE_SIZE), F.lit(1))
    tile = F.pmod(F.xxhash64("product_id"), tile_count).alias("tile")
    tile_products = F.collect_list("product_id").alias("products")
    tiles = items.groupBy("order_id", "size", tile).agg(tile_products)
    remaining_products = F.slice("products", F.col("place") + 2, F.size("products"))
    intra_tile_pairs = tiles.select(
        "products", F.posexplode("products").alias("place", "one")
    ).select("one", F.explode(remaining_products).alias("other"))
    replicated_tiles = tiles.filter(F.col("tile") > 0).select(
        "order_id",
        F.explode(F.sequence(F.lit(0), F.col("tile") - 1)).alias("tile"),
        F.col("products").alias("others"),
    )
    cross_tile_pairs = (
        tiles.dropna(subset="size")
        .join(replicated_tiles, ["order_id", "tile"])
        .select(F.explode("products").alias("one"), "others")
        .select("one", F.explode("others").alias("other"))
    )
    return intra_tile_pairs.union(cross_tile_pairs).select(
        F.least("one", "other").alias("product_a"),
        F.greatest("one", "other").alias("product_b"),
    )
