"""A k-nearest neighbours (k-NN) classifier for document quality.

Each text is a hashed bag of words and word shapes (case, digits, punctuation). A word that repeats
either of the previous two counts only towards a dedicated repetition feature. Latent semantic
analysis (LSA), fitted on the labelled sample, reduces these features to a low-dimensional
embedding. The training embeddings are broadcast, and documents are compared with all of them in
batches using exact cosine similarity, so scoring needs no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.blocks import as_binary, from_binary, map_texts, select_texts
from tillbook.llm.training import sample_labelled_documents
from tillbook.llm.words import hash_strings, split_words

WORD_TERMS = 768
SHAPE_TERMS = 255
TERMS = WORD_TERMS + SHAPE_TERMS + 1

# Word shape placeholders for runs of uppercase letters, other letters and digits.
_SHAPES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\pN+", "0"))
_REPETITION_TERM_INDEX = TERMS - 1
_COSINES_PER_BLOCK = 1 << 20
_TIE_TOLERANCE = 1e-9
_PRIOR_WEIGHT = 1e-9


class KnnModel(NamedTuple):
    """The LSA ``projection`` matrix, with the training documents' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8192,
    max_bytes: int = 1 << 30,
    dimensions: int = 48,
) -> KnnModel:
    """Fit the model on a sample of labelled documents, where label 1 means good quality.

    ``max_documents`` limits the data collected to the driver (2 KB per document) and the broadcast
    size (8 bytes per dimension per document).
    """
    sample = sample_labelled_documents(docs, labels, max_documents, max_bytes)
    features = map_texts(
        sample,
        lambda texts: {"terms": as_binary(_compute_term_vectors(texts))},
        "terms binary",
    )
    examples = features.toArrow().sort_by(
        [("terms", "ascending"), ("label", "ascending")]
    )
    terms = from_binary(examples["terms"].combine_chunks(), np.float16).reshape(
        -1, TERMS
    )
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    blocks = np.array_split(terms, 8)
    tfidf_blocks = (_l2_normalize(block * idf) for block in blocks)
    _, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in tfidf_blocks))
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : max(1, min(dimensions, len(terms)))]
    )
    vectors = np.concatenate([_l2_normalize(block @ projection) for block in blocks])
    return KnnModel(
        projection, vectors, examples["label"].to_numpy().astype(np.float64)
    )


def score(
    docs: DataFrame, model: KnnModel, neighbours: int = 9, sharpness: float = 16
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the weighted mean of its neighbours' labels.

    Neighbours are weighted by cosine similarity raised to the power ``sharpness``, and all ties at
    the k-th rank are included. A text with no similar neighbours, such as an empty one, falls back
    to the smoothed fraction of positive labels, which is 0.5 if there are no labels.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> dict:
        local_model = KnnModel(*broadcast_model.value)
        vectors = embed(texts, local_model.projection)
        blocks = np.array_split(
            vectors, 1 + len(texts) * len(local_model.labels) // _COSINES_PER_BLOCK
        )
        scores = [
            _compute_knn_scores(local_model, block, neighbours, sharpness)
            for block in blocks
        ]
        return {"score": np.concatenate(scores)}

    return map_texts(select_texts(docs), score_batch, "score double")


def embed(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Embed each text as a unit vector in the latent space, or a zero vector if it has no words."""
    return _l2_normalize(_compute_term_vectors(texts) @ projection)


def _compute_knn_scores(
    model: KnnModel, vectors: np.ndarray, neighbours: int, sharpness: float
) -> np.ndarray:
    similarities = vectors @ model.vectors.T
    cutoffs = np.zeros((len(vectors), 1))
    if len(model.labels) > neighbours:
        cutoffs = (
            np.partition(similarities, -neighbours, axis=1)[:, [-neighbours]]
            - _TIE_TOLERANCE
        ).clip(min=0)
    doc_indices, neighbour_indices = np.nonzero(similarities > cutoffs)
    weights = similarities[doc_indices, neighbour_indices] ** sharpness
    label_sums = np.bincount(
        doc_indices, weights * model.labels[neighbour_indices], len(vectors)
    )
    prior = (model.labels.sum() + 1) / (len(model.labels) + 2)
    return (label_sums + _PRIOR_WEIGHT * prior) / (
        np.bincount(doc_indices, weights, len(label_sums)) + _PRIOR_WEIGHT
    )


def _compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's length-normalised term frequencies."""
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, placeholder in _SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, placeholder)
    shapes = shapes.dictionary_encode()
    word_terms = hash_strings(pc.utf8_lower(words.vocabulary)) % WORD_TERMS
    shape_terms = (
        WORD_TERMS + (hash_strings(shapes.dictionary) % SHAPE_TERMS)[shapes.indices]
    )
    previous_codes = words.previous(words.codes, -1)
    is_repeat = (words.codes == previous_codes) | (
        words.codes == words.previous(previous_codes, -1)
    )

    row_offsets = words.owners() * TERMS
    flat_indices = [
        row_offsets
        + np.where(
            is_repeat, _REPETITION_TERM_INDEX, terms.astype(np.int64)[words.codes]
        )
        for terms in (word_terms, shape_terms)
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * TERMS
    ).reshape(-1, TERMS)
    return np.sqrt(counts / words.lengths().clip(min=1)[:, None]).astype(np.float16)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-12)
