"""Helpers for building small synthetic test corpora."""

import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size rows copies document words lines failures kept score label count ids row digest "
    "fingerprint component_id bucket content_hash given _rank _salt _copy _slice"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\nthree",
    "one two three",
    "É é   a b   x   y \x1c \x00 \x85 漢字 😀　 \n\n z",
    "it's  <|endoftext|>  we'll\n\n\n  go  ",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a b c a b c d a b c a a a a",
    "# one | two *** <b> 100% $5 & so on...\n- point … \n• POINT",
    "x" * 20_000,
]


def generate_text(seed, num_words, vocabulary=3_000):
    """Generate a text of ``num_words`` synthetic words, twelve per line."""
    rng = random.Random(seed)
    syllables = ["ba", "de", "ki", "lo", "mu", "na", "pe", "ri"]
    word_ids = (int(vocabulary * rng.random() ** 2) for _ in range(num_words))
    words = [
        "".join(syllables[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def make_edge_case_rows():
    """Build rows covering nulls in each column, empty and long texts, and duplicate texts and rows."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:2],
        generate_text(1, 30_000),
        *[generate_text(2, 80)] * 3,
        generate_text(3, 80),
    ]
    sources = ["b", "a", None, "é", "B"]
    rows = [(index - 2, text, sources[index % 5]) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (None, generate_text(4, 60), "a"),
        (2**62, generate_text(5, 70), None),
    ]


def make_docs_table(rows):
    """Build an Arrow table from (doc_id, text, source) rows, adding ``CONFLICTING_COLUMNS``."""
    ids, texts, sources = list(zip(*rows, strict=True)) or [()] * 3
    columns = {"text": texts, "source": sources} | {
        name: [name] * len(ids) for name in CONFLICTING_COLUMNS
    }
    string_arrays = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return pa.table({"doc_id": pa.array(ids, pa.int64()), **string_arrays})


def make_docs_df(spark, rows):
    return spark.createDataFrame(make_docs_table(rows)).coalesce(3)


def documents(spark, texts):
    """Build a DataFrame with one document per text and sequential ids starting at 0."""
    return make_docs_df(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def make_labels_df(spark, labels):
    ids = pa.array(range(len(labels)), pa.int64())
    values = pa.array(labels, pa.int32())
    return spark.createDataFrame(pa.table({"doc_id": ids, "label": values}))


def write_corpus(data_dir, rows):
    """Write documents and labels as Parquet. The labels include nulls and an unmatched id."""
    pq.write_table(make_docs_table(rows), data_dir / "documents.parquet")
    ids = pa.array([*(row[0] for row in rows), 77_777], pa.int64())
    label_values = pa.array(
        [[0, 1, 1, None][index % 4] for index in range(len(ids))], pa.int32()
    )
    labels = pa.table({"doc_id": ids, "quality": label_values, "toxic": label_values})
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


def read_parquet_rows(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def records(df):
    return df.toArrow().to_pylist()


def index_by_doc_id(df):
    return {row["doc_id"]: row for row in records(df)}


def split_into_words(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0d]+", text.encode().lower().decode() if lower else text
    )


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds
