"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first, then bucketed by LSH band. Candidate
pairs are never materialized. Each bucket is split into tiles of bounded size, and a task compares
the sketches in a comparison group of one or two tiles, keyed by the ``meeting`` column. Only
documents that pass are joined to their texts. The verification task returns a spanning forest, so
it emits fewer edges than it has documents.

The first pass compares within single tiles of each document's largest buckets, which connects even
huge duplicate clusters at linear cost. The second pass covers every pair that shares a bucket and
is not yet connected, so no candidate is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.blocks import from_binary, map_texts, select_texts
from tillbook.llm.joins import split_by_id
from tillbook.llm.odd_sketches import SIGNATURE_COLUMNS, Similarity, sketch_distances
from tillbook.operators.components import connected_components
from tillbook.operators.groups import first_per_group, with_group_aggregates
from tillbook.sources.storage import materialize

TILE_BYTES = 6 << 20
TILE_DOCUMENTS = 2048
FIRST_PASS_BUCKETS = 2
DEFAULT_SIMILARITY = Similarity()


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Documents with no words or a null id match nothing and are always kept. Rows that share an id
    are treated as one document with the edges of all its texts.
    """
    texts = select_texts(docs)
    signatures = materialize(
        map_texts(texts, similarity.signatures, SIGNATURE_COLUMNS), "minhash"
    )
    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    bucket_members = _find_shared_buckets(
        first_per_group(valid_signatures, ["digest"], "doc_id")
    )
    candidate_ids = materialize(bucket_members.select("doc_id").distinct(), "contested")
    sketches = (
        split_by_id(valid_signatures, candidate_ids)[0]
        .select("doc_id", "sketch")
        .distinct()
    )
    candidate_texts = materialize(
        split_by_id(texts, candidate_ids)[0], "texts", compression="zstd"
    )
    find_edges = partial(_find_verified_edges, similarity, sketches, candidate_texts)

    exact_matches = with_group_aggregates(
        valid_signatures.select("doc_id", "digest"),
        ["digest"],
        ["doc_id"],
        first=(F.min, "doc_id"),
    )
    initial_roots = connected_components(
        find_edges(_select_largest_buckets(bucket_members))
    )
    remaining_edges = find_edges(
        _pair_unconnected_tiles(_with_component(bucket_members, initial_roots))
    )
    roots = connected_components(
        initial_roots.union(remaining_edges).union(
            exact_matches.select("doc_id", "first")
        )
    )
    labelled = _with_component(signatures.select("doc_id", "n_shingles"), roots)
    return labelled.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` keeps, one per non-null id."""
    groups = find_near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    duplicate_ids = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicate_ids = materialize(duplicate_ids, "near-copies")
    _, unique_docs = split_by_id(docs, duplicate_ids)
    repeated_id_docs, _ = split_by_id(docs, duplicate_ids.filter("kept"))
    rows = repeated_id_docs.select(F.struct("*").alias("document"), "doc_id", "text")
    return unique_docs.union(
        first_per_group(rows, ["doc_id"], "text").select("document.*")
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents, each with its tile index ``slot``."""
    weight = F.greatest("n_bytes", F.lit(TILE_BYTES // TILE_DOCUMENTS)).alias("weight")
    bucket_members = signatures.select(
        "doc_id", weight, F.explode("buckets").alias("bucket")
    )
    with_bucket_weight = with_group_aggregates(
        bucket_members, ["bucket"], ["doc_id"], bucket_weight=(F.sum, "weight")
    )
    shared = with_bucket_weight.filter("bucket_weight > weight")
    return materialize(
        shared.withColumn("slot", _assign_tile(_tile_count("bucket_weight"))), "buckets"
    )


def _select_largest_buckets(bucket_members: DataFrame) -> DataFrame:
    """Build first-pass comparison groups from each document's largest buckets, which duplicates share."""
    weight_window = Window.partitionBy("doc_id").orderBy(
        F.desc("bucket_weight"), "bucket"
    )
    return (
        bucket_members.withColumn("rank", F.row_number().over(weight_window))
        .filter(F.col("rank") <= FIRST_PASS_BUCKETS)
        .select(
            F.xxhash64("bucket", "slot").alias("meeting"),
            "doc_id",
            F.col("doc_id").alias("component_id"),
        )
    )


def _pair_unconnected_tiles(bucket_members: DataFrame) -> DataFrame:
    """Build second-pass comparison groups: tile pairs, except within a bucket's largest component.

    Tiles of the other components are numbered first, followed by those of the largest (``main``).
    """
    component_weights = bucket_members.groupBy("bucket", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    main_component = F.max(F.struct("weight", "component_id")).alias("main")
    multi_component_buckets = (
        component_weights.groupBy("bucket")
        .agg(main_component, F.sum("weight").alias("total"))
        .filter("total > main.weight")
        .select("bucket", "main", _explode_range(_tile_count("total")).alias("slot"))
    )
    in_main = F.col("component_id") == F.col("main.component_id")
    n_main_tiles = _tile_count("main.weight")
    n_other_tiles = _tile_count("bucket_weight - main.weight")
    tile_index = F.when(in_main, n_other_tiles + _assign_tile(n_main_tiles)).otherwise(
        _assign_tile(n_other_tiles)
    )
    n_partner_tiles = F.when(in_main, n_other_tiles).otherwise(
        n_other_tiles + n_main_tiles
    )
    group_key = F.xxhash64(
        "bucket", F.least("own", "partner"), F.greatest("own", "partner")
    )
    return (
        bucket_members.join(multi_component_buckets, ["bucket", "slot"])
        .select(
            "*",
            tile_index.alias("own"),
            _explode_range(n_partner_tiles).alias("partner"),
        )
        .filter("own != partner")
        .select(group_key.alias("meeting"), "doc_id", "component_id")
    )


def _find_verified_edges(
    similarity: Similarity, sketches: DataFrame, texts: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Return verified edges between the components of documents in the same comparison group."""
    candidates = _apply_per_comparison_group(
        meetings.join(sketches, "doc_id"),
        partial(_find_candidate_documents, similarity),
        "meeting long, doc_id long, component_id long, sketch binary",
    )
    candidates = materialize(candidates, "promising")
    candidate_texts, _ = split_by_id(texts, candidates)
    return _apply_per_comparison_group(
        candidates.join(candidate_texts.distinct(), "doc_id"),
        partial(_find_spanning_edges, similarity),
        "one long, other long",
    )


def _apply_per_comparison_group(
    rows: DataFrame,
    compare_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    columns: str,
) -> DataFrame:
    """Apply ``compare_fn`` to each comparison group, batching small groups into one Arrow transfer."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.RecordBatch.from_struct_array(cell.values) for cell in batch["rows"]
            )
            yield pa.concat_batches([compare_fn(group) for group in groups])

    grouped = (
        rows.repartition("meeting")
        .groupBy("meeting")
        .agg(F.collect_list(F.struct(*rows.columns)).alias("rows"))
    )
    return (
        grouped.filter(F.size("rows") > 1)
        .select("rows")
        .mapInArrow(process_batches, columns)
    )


def _find_candidate_documents(
    similarity: Similarity, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Return documents within the maximum sketch distance of a document in another component."""
    rows, largest_start = _move_largest_component_last(rows)
    components = rows["component_id"].to_numpy()
    sketches = _sketch_matrix(rows)
    max_distance = similarity.max_sketch_distance()
    is_candidate = np.zeros(len(rows), bool)
    for i in range(largest_start):
        subsequent = slice(i + 1, None)
        is_close = sketch_distances(sketches, i, subsequent) <= max_distance
        is_close &= components[subsequent] != components[i]
        is_candidate[subsequent] |= is_close
        is_candidate[i] |= is_close.any()
    return rows.filter(is_candidate).select(
        ["meeting", "doc_id", "component_id", "sketch"]
    )


def _find_spanning_edges(
    similarity: Similarity, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify unconnected candidates by exact Jaccard similarity and return spanning forest edges."""
    rows, largest_start = _move_largest_component_last(rows)
    initial_components = rows["component_id"].to_numpy()
    sketches = _sketch_matrix(rows)
    shingle_sets = similarity.shingle_sets(rows["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingles = pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]), encoded.indices
    )

    components = initial_components.copy()
    max_distance = similarity.max_sketch_distance()
    for i in range(largest_start):
        candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        candidates = candidates[
            sketch_distances(sketches, i, candidates) <= max_distance
        ]
        if not len(candidates):
            continue
        in_current_doc = np.zeros(len(encoded.dictionary), bool)
        in_current_doc[shingles[i].values.to_numpy()] = True
        candidate_shingles = shingles.take(candidates)
        intersection_sizes = np.add.reduceat(
            in_current_doc[candidate_shingles.values.to_numpy()],
            candidate_shingles.offsets.to_numpy()[:-1],
        )
        matches = candidates[
            similarity.reached(
                intersection_sizes, sizes[i] + sizes[candidates] - intersection_sizes
            )
        ]
        components_to_merge = components[np.append(matches, i)]
        components[np.isin(components, components_to_merge)] = components_to_merge.min()
    is_relabelled = components != initial_components
    return pa.record_batch(
        {"one": initial_components[is_relabelled], "other": components[is_relabelled]}
    )


def _move_largest_component_last(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
    """Return the rows with the largest component last, and the index where that component starts."""
    components = rows["component_id"].to_numpy()
    component_ids, sizes = np.unique(components, return_counts=True)
    return (
        rows.take(np.argsort(components == component_ids[sizes.argmax()])),
        len(rows) - sizes.max(),
    )


def _sketch_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return from_binary(rows["sketch"], np.uint64).reshape(len(rows), -1).T.copy()


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")


def _tile_count(weight: str) -> Column:
    return F.ceil(F.expr(weight) / TILE_BYTES)


def _assign_tile(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "bucket"), n_tiles)


def _explode_range(stop: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), stop - 1))
