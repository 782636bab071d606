"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import exact_dedup, mixing, near_dedup, quality_rules
from tillbook.llm.queries import read_documents, standard_mix, standard_packing
from tillbook.sources.storage import IterationCheckpointer


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return quality_rules.filter_by_policy(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mixing.mix(docs, standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every document copy, returning sequence pieces with their token ids."""
    return standard_packing(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each output to shared storage.

    A checkpoint is deleted once the next one is written, so at most two exist at a time.
    """
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer("stage")
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
