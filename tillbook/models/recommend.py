"""Recommend products that a customer has not purchased yet.

Fits a latent-factor model on all purchases. The customer-product matrix is normalized to downweight
frequent buyers and popular products, then reduced to its leading singular vectors by subspace
iteration. Each iteration multiplies every customer's full history by the current product factors.
Cost is linear in the number of purchases rather than quadratic in history length, and every
product is scored for every customer.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import TillbookError
from tillbook.operators.ordered import with_row_number
from tillbook.sources.storage import materialize

NUM_FACTORS = 32
NUM_ITERATIONS = 5
# Fall back to popularity for products where the factors provide no signal.
POPULARITY_WEIGHT = 0.01
# Product factors are sent to every task, at 256 bytes per product. Larger catalogues raise an
# error instead of being truncated.
MAX_PRODUCTS = 500_000

_SCORES_PER_BLOCK = 1 << 21
_SCORE_DECIMALS = 8


def recommend(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top unpurchased products with their ``position`` and ``score``.

    Ties are broken by popularity. The most popular unpurchased products are included as a baseline,
    in separate rows that have a ``baseline_position`` instead.
    """
    purchase_pairs = lines.select("customer_id", "product_id").dropna().distinct()
    purchases = materialize(purchase_pairs, "purchases")
    popularity = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked = with_row_number(popularity, "rank", [F.desc("buyers"), "product_id"])
    products = materialize(ranked.withColumn("rank", F.col("rank") - 1), "products")
    buyers = products.orderBy("rank").limit(MAX_PRODUCTS + 1).select("buyers").toArrow()
    if len(buyers) > MAX_PRODUCTS:
        raise TillbookError(
            f"The recommender handles at most {MAX_PRODUCTS:,} products"
        )
    buyers = buyers["buyers"].to_numpy()

    # Products are unique within a history, so the check above also bounds the list size.
    by_customer = purchases.join(products, "product_id").groupBy("customer_id")
    histories = materialize(
        by_customer.agg(F.collect_list("rank").alias("owned")), "histories"
    )
    recommendations = histories.mapInArrow(
        partial(
            _recommend_batches, _fit_product_factors(histories, buyers), buyers, count
        ),
        "customer_id string, rank long, position int, score double, baseline_position int",
    )
    return recommendations.join(F.broadcast(products), "rank").drop("rank", "buyers")


def with_outcome(recommendations: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add a ``bought_later`` flag for customer-product pairs that appear in ``test_df``."""
    join_keys = ["customer_id", "product_id"]
    purchases = test_df.select(*join_keys, F.lit(True).alias("bought_later")).distinct()
    return recommendations.join(purchases, join_keys, "left").fillna(
        {"bought_later": False}
    )


def evaluate(labelled: DataFrame, count: int = 10) -> dict[str, int]:
    """Count the model and baseline recommendations that were later purchased."""

    def count_hits(position_col: str) -> Column:
        return F.count_if(F.col("bought_later") & (F.col(position_col) <= count))

    metrics = labelled.agg(
        count_hits("position").alias("model_hits"),
        count_hits("baseline_position").alias("baseline_hits"),
    )
    return metrics.first().asDict()


def _fit_product_factors(histories: DataFrame, buyers: np.ndarray) -> np.ndarray:
    """Fit one factor vector per product; their dot products measure co-purchase affinity."""
    num_factors = min(NUM_FACTORS, len(buyers))
    weights = 1 / np.sqrt(buyers)[:, None]
    subspace = np.random.default_rng(0).normal(size=(len(buyers), num_factors))
    if not num_factors:
        return subspace
    sum_exprs = [F.expr(f"sum(part[{i}])") for i in range(num_factors)]
    for _ in range(NUM_ITERATIONS):
        basis = np.linalg.qr(subspace).Q
        partial_sums = histories.select("owned").mapInArrow(
            partial(_sum_buyer_factors, basis * weights),
            "rank long, part array<double>",
        )
        ranks, *columns = partial_sums.groupBy("rank").agg(*sum_exprs).toArrow().columns
        subspace = np.column_stack(columns)[np.argsort(ranks)] * weights
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
    return basis @ eigenvectors * np.sqrt(eigenvalues.clip(min=0)) * weights


def _compute_customer_factors(
    factors: np.ndarray, histories: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return mean product factors per customer, and customer and product indices per purchase."""
    sizes = histories.value_lengths().to_numpy()
    product_idx = histories.flatten().to_numpy()
    means = (
        np.add.reduceat(factors[product_idx], np.cumsum(sizes) - sizes) / sizes[:, None]
    )
    return means, np.repeat(np.arange(len(sizes)), sizes), product_idx


def _sum_buyer_factors(
    factors: np.ndarray, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    """Sum the customer factors of each product's buyers within one partition."""
    sums = np.zeros_like(factors)
    has_buyers = np.zeros(len(factors), bool)
    for batch in batches:
        customer_factors, customer_idx, product_idx = _compute_customer_factors(
            factors, batch["owned"]
        )
        np.add.at(sums, product_idx, customer_factors[customer_idx])
        has_buyers[product_idx] = True
    if has_buyers.any():
        yield pa.record_batch(
            {"rank": np.flatnonzero(has_buyers), "part": list(sums[has_buyers])}
        )


def _recommend_batches(
    factors: np.ndarray, buyers: np.ndarray, count: int, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_size = max(1, _SCORES_PER_BLOCK // len(buyers))
        for block in (
            batch.slice(start, block_size) for start in range(0, len(batch), block_size)
        ):
            customer_factors, customer_idx, product_idx = _compute_customer_factors(
                factors, block["owned"]
            )
            affinity = (customer_factors @ factors.T).clip(
                min=0
            ) + POPULARITY_WEIGHT / buyers.sum()
            model_scores = np.round(affinity * buyers, _SCORE_DECIMALS)
            for name, scores in (
                ("position", model_scores),
                ("baseline_position", model_scores * 0),
            ):
                scores[customer_idx, product_idx] = -1
                row_idx, ranks, positions = _top_k_per_row(scores, count)
                null_positions = pa.nulls(len(row_idx), pa.int32())
                columns = {
                    "customer_id": block["customer_id"].take(row_idx),
                    "rank": ranks,
                    "position": null_positions,
                    "score": scores[row_idx, ranks],
                    "baseline_position": null_positions,
                }
                yield pa.record_batch(columns | {name: positions})


def _top_k_per_row(
    scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and position of each row's top non-negative scores.

    Ties are broken by the lowest column index.
    """
    num_cols = scores.shape[1]
    sort_keys = (
        np.arange(num_cols)
        - np.rint(scores * 10**_SCORE_DECIMALS).astype(np.int64) * num_cols
    )
    top_keys = np.sort(
        np.partition(sort_keys, min(count, num_cols) - 1, axis=1)[:, :count], axis=1
    )
    row_idx, positions = np.nonzero(top_keys < num_cols)
    return (
        row_idx,
        top_keys[row_idx, positions] % num_cols,
        positions.astype(np.int32) + 1,
    )
