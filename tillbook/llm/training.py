"""Deterministic, size-limited sampling of labelled documents for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.blocks import select_texts
from tillbook.sources.storage import materialize


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_documents`` documents with at most ``max_bytes`` of text in total.

    Returns ``label`` and the untruncated ``text``. ``labels`` has a ``doc_id`` and a ``label`` of 0
    or 1. Other values and labels with no matching document are ignored, and conflicting labels
    resolve to 1. Examples are deduplicated by label and text, so heavily duplicated documents
    cannot dominate the sample.
    """
    texts = select_texts(docs)
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("label", "text")
        .distinct()
    )
    sample = materialize(
        examples.withColumn("draw", F.xxhash64("label", "text")), "examples"
    )
    sizes = sample.select("draw", F.octet_length("text").alias("size"))
    sizes = (
        sizes.filter(F.col("size") <= max_bytes).orderBy("draw").limit(max_documents)
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy("draw"))
    within_budget = sizes.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= max_bytes
    )
    sample = sample.join(F.broadcast(within_budget), "draw", "left_semi")
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return sample.repartition(num_partitions, "draw").select("label", "text")
