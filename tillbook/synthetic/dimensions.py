"""Synthetic product and customer dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.hashing import KeyedRandom
from tillbook.operators.ordered import range_partition, with_window_columns
from tillbook.sources.storage import materialize

PRODUCTS_PER_SUBCATEGORY = 5
# Fraction of customers in each segment.
SEGMENT_SHARES = {"Consumer": 0.52, "Corporate": 0.30, "Home Office": 0.18}

_ROWS_PER_PARTITION = 1_000_000


def numbers(spark: SparkSession, count: int) -> DataFrame:
    """Return column ``n`` from 1 to ``count``, scaling the partition count with the row count."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // _ROWS_PER_PARTITION
    )
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF("n")


def products(terms_df: DataFrame) -> DataFrame:
    """Generate five numbered products per sub-category row, each inheriting its pricing terms."""
    variant_number = F.explode(F.sequence(F.lit(1), F.lit(PRODUCTS_PER_SUBCATEGORY)))
    return terms_df.withColumn("i", variant_number).select(
        F.concat_ws("-", "id_prefix", 10_000 + 37 * F.col("i")).alias("product_id"),
        F.concat_ws(" Product ", "sub_category", "i").alias("product_name"),
        *terms_df.drop("id_prefix").columns,
    )


def customers(names_df: DataFrame, count: int, seed: int) -> DataFrame:
    """Generate ``count`` customers by recombining the first and last words of ``customer_name``.

    The words are indexed and looked up with a join, so the name pool can be arbitrarily large.
    """
    words = F.regexp_extract_all("customer_name", F.lit("[^ ]+"), 0)
    name_parts = {
        "first": F.try_element_at(words, F.lit(1)),
        "last": F.try_element_at(words, F.lit(-1)),
    }
    pool_df = (
        names_df.withColumns(name_parts)
        .unpivot([], list(name_parts), "end", "word")
        .dropna()
        .distinct()
    )
    pool_df = with_window_columns(
        range_partition(pool_df, ["end"], ["word"]), running={"lot": F.lit(1)}
    )
    pool_df = materialize(pool_df.select("end", "lot", "word"), "name-words")
    pool_sizes = dict(pool_df.groupBy("end").count().collect())
    if count and not pool_sizes:
        raise ValueError("There are no names to draw words from")

    rng = KeyedRandom(seed, "n")
    customers_df = numbers(names_df.sparkSession, count)
    for part in name_parts:
        candidates_df = pool_df.filter(F.col("end") == part).select(
            "lot", F.col("word").alias(part)
        )
        word_index = rng.integer(f"{part} name", 1, pool_sizes.get(part, 1))
        customers_df = customers_df.withColumn("lot", word_index).join(
            candidates_df, "lot"
        )
    return customers_df.select(
        F.concat(F.lit("CG-"), F.col("n") + 9_999).alias("customer_id"),
        F.concat_ws(" ", *name_parts).alias("customer_name"),
        rng.weighted("segment", SEGMENT_SHARES).alias("segment"),
    )
