"""Test that packing preserves each document's token ids and the Hilbert curve preserves locality."""

import itertools
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, records, read_parquet_rows
from tests.support import collect_tuples
from tillbook.llm import joins, packing, queries
from tillbook.llm.hilbert import hilbert_keys
from tillbook.llm.tokenizing import BlockEncoder


def get_tokenizer_path(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_reference_ids(texts, name=queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def collect_in_stream_order(pieces):
    return sorted(
        records(pieces), key=lambda piece: (piece["sequence_id"], piece["offset"])
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_full_text_encoding(name):
    rng = random.Random(3)
    pool = [*"   \n\n\t\r\x0b\x1c\x85\xa0   　aé漢1.©–", "'s", "<|endoftext|>"]
    encoder = BlockEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    fuzz_texts = ["".join(rng.choices(pool, k=rng.randrange(25))) for _ in range(4000)]
    for texts in ([""], EDGE_CASE_TEXTS[1:], fuzz_texts[:3000], fuzz_texts[2000:]):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == encode_reference_ids(texts, name)


def test_uncached_words_are_batched_for_tokenization(monkeypatch):
    encoder = BlockEncoder(Path(get_tokenizer_path()).read_text("utf-8"))
    tokenizer_inputs = []
    tokenize = encoder._ids
    monkeypatch.setattr(
        encoder, "_ids", lambda batch: tokenizer_inputs.extend(batch) or tokenize(batch)
    )
    texts = [
        " ".join(f"word{n}" for n in range(2000)),
        "to",
        "gether\n",
        "\nand\xa0",
        "  more",
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == encode_reference_ids(texts)
    assert len(tokenizer_inputs) < 50


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("data", ["tiny_dir", "odd_corpus"])
def test_packed_pieces_are_contiguous_and_reconstruct_documents(
    request, contrary_spark, data
):
    data_dir = request.getfixturevalue(data)
    pieces = queries.standard_packing(queries.read_documents(contrary_spark, data_dir))
    position, token_ids, actual = 0, [], Counter()
    for piece in collect_in_stream_order(pieces):
        assert divmod(position, 2048) == (piece["sequence_id"], piece["offset"])
        assert 0 < len(piece["ids"]) == piece["length"] <= 2048 - piece["offset"]
        assert piece["ids_crc32"] == zlib.crc32(np.array(piece["ids"], "<u4"))
        assert piece["start"] == len(token_ids)
        position = position + piece["length"]
        token_ids = token_ids + piece["ids"]
        if len(token_ids) == piece["doc_tokens"]:
            actual[piece["doc_id"], tuple(token_ids)] += 1
            token_ids = []
    docs = read_parquet_rows(data_dir)
    expected = zip(docs, encode_reference_ids(doc["text"] for doc in docs), strict=True)
    assert actual == Counter((doc["doc_id"], (*ids, 1)) for doc, ids in expected)


def test_similar_documents_are_adjacent_regardless_of_partitioning(
    spark, contrary_spark, monkeypatch
):
    rng = random.Random(5)
    topics = [
        "rain snow wind storm cloud",
        "flour sugar oven bread",
        "goal team match coach score",
    ]
    texts = [" ".join(rng.choices(topics[n % 3].split(), k=400)) for n in range(90)]
    baseline = collect_in_stream_order(
        packing.pack(documents(spark, texts), get_tokenizer_path(), end_id=1)
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    repartitioned_df = documents(contrary_spark, texts).repartition(4)
    assert (
        collect_in_stream_order(
            packing.pack(repartitioned_df, get_tokenizer_path(), end_id=1)
        )
        == baseline
    )
    assert len(list(itertools.groupby(piece["doc_id"] % 3 for piece in baseline))) <= 10


@pytest.mark.parametrize(("tokens", "last_length"), [(20, 4), (21, 8)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokens, last_length
):
    text, large_end_id = " a" * (tokens - 1), 70_000
    pieces = packing.pack(
        documents(spark, [text]), get_tokenizer_path(), large_end_id, sequence_length=8
    )
    rows = sorted(
        collect_tuples(packing.assemble_sequences(pieces, pad_id=0, sequence_length=8))
    )
    ids = [*encode_reference_ids([text])[0], large_end_id, 0, 0, 0]
    assert [row[1] for row in rows] == [ids[:8], ids[8:16], ids[16 : 16 + last_length]]
    assert rows[-1][2:] == (tokens - 16, [0], [0])
