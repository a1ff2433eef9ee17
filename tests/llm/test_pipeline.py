"""Tests for the document-to-token pipeline. All texts, including the insults, are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chartcue.llm.runtime import materialize
from tests.llm.corpora import random_text, collect_and_check_extras
from tests.support.compare import assert_same_rows

ITEM = random_text(1, 30)
ARTICLE = random_text(2, 200)
# Each entry is an input row with the stage expected to drop it, or None if it is retained.
ROWS = [
    *(((n, f"{random_text(n, 9)} you grump"), "toxicity") for n in range(100, 140)),
    *(((n, random_text(n, 11)), None) for n in range(140, 180)),
    ((1, ARTICLE), "exact_dedup"),
    ((2, ARTICLE), None),
    ((2, ARTICLE), "exact_dedup"),
    ((3, f"{ARTICLE} and more"), "near_dedup"),
    ((4, f"{random_text(3, 50)} {ITEM} {random_text(4, 50)}"), "decontamination"),
    ((5, ""), "exact_dedup"),
    ((6, None), None),
    ((7, random_text(5, 20_000)), None),
    ((None, "no id"), None),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [{"doc_id": doc_id, "text": text} for (doc_id, text), _ in ROWS],
        "labels": [{"doc_id": n, "toxic": int(n < 140)} for n in range(100, 180)],
        "benchmark": [{"item_id": 1, "text": ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), source_dir / f"{name}.parquet")
    return str(source_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, corpus, source):
    docs_df, remaining = corpus(row for row, _ in ROWS), ROWS
    columns = docs_df.columns
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs_df, remaining = materialize(apply(spark, docs_df, source)), [
            row for row in remaining if row[1] != name
        ]
        assert docs_df.columns == columns
        assert_same_rows(
            collect_and_check_extras(docs_df, "doc_id", "text"),
            [row for row, _ in remaining],
        )


def test_run_tokenizes_retained_rows_and_cleans_up_intermediates(
    spark, source, scratch_files
):
    files_before = scratch_files()
    encoded_rows = corpus_pipeline.run(spark, source).collect()
    expected = [
        (doc_id, bool(text)) for (doc_id, text), dropped_by in ROWS if not dropped_by
    ]
    assert_same_rows([(row.doc_id, row.n_tokens > 0) for row in encoded_rows], expected)
    assert [row.decoded for row in encoded_rows if row.doc_id is None] == [
        "no</w> id</w>"
    ]
    assert len(scratch_files() - files_before) == 1


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_empty_corpus(spark, corpus, source, name, apply):
    assert apply(spark, corpus([]), source).collect() == []
