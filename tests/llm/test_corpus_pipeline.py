"""End-to-end tests of the corpus pipeline, using synthetic duplicates and low-quality texts."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    records,
    write_corpus,
)
from tests.support import assert_same_rows, column, collect_tuples
from tillbook.sources.storage import save


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    original = generate_text(50, 200)
    injected_texts = [
        original,
        f"{original} appended",
        original.replace(" ", "### "),
        generate_text(51, 90),
    ]
    rows = make_edge_case_rows() + [
        (100 + n, text, "planted") for n, text in enumerate(injected_texts)
    ]
    data_dir, docs, id_counts = (
        write_corpus(tmp_path, rows),
        make_docs_df(spark, rows),
        {},
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = save(stage(spark, docs, data_dir), f"{data_dir}/{name}")
        id_counts[name] = Counter(column(docs, "doc_id"))

    deduped_ids = Counter([12, 15, 16, None, 2**62, 100, 103])
    assert id_counts["quality_rules"] == deduped_ids + Counter([13, 14, 16, 101])
    assert id_counts["exact_dedup"] == deduped_ids + Counter([101])
    assert id_counts["near_dedup"] == deduped_ids
    assert deduped_ids < id_counts["mixing"] <= deduped_ids + deduped_ids
    assert (
        Counter(row["doc_id"] for row in records(docs) if row["start"] == 0)
        == id_counts["mixing"]
    )
    assert_same_rows(
        collect_tuples(corpus_pipeline.run(spark, data_dir)), collect_tuples(docs)
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
