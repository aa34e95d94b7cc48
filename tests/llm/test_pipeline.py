"""End-to-end tests for the corpus pipeline. All texts, labels and personal data are synthetic."""

from __future__ import annotations

import corpus_pipeline
from stockpot.llm.tables import read_table
from stockpot.scratch import materialize_table
from tests.llm.support import prose, with_extra_columns, write_tables
from tests.support import to_sorted_rows


def test_each_stage_removes_or_modifies_only_expected_rows(spark, rng, tmp_path):
    passage = prose(rng, 30)
    original = prose(rng, 200)
    texts = [prose(rng, 40) + " you idiot" * (i < 20) for i in range(150)]
    texts += [
        original,
        f"{original} more",
        original.upper(),
        f"{prose(rng, 50)} {passage}",
    ]
    texts += ["write to jo@example.org", None, "", prose(rng, 50_000)]
    rows = [
        (i, text, None, None, text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    labels = [(i, 1, int(i < 20)) for i in range(5, 150)]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, passage)]
    )
    removed_ids = {
        "toxicity": range(20),
        "jaccard_join": [151, 152],
        "decontamination": [153],
    }

    docs_df = with_extra_columns(
        read_table(spark, data_dir, "documents"), "row findings matches doc"
    )
    expected, columns = dict(enumerate(texts)), docs_df.columns
    docs_df = docs_df.union(docs_df.where("doc_id = 30"))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize_table(stage(spark, docs_df, data_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids.get(name, [])
        }
        actual = dict(to_sorted_rows(docs_df, "doc_id", "text"))
        assert docs_df.columns == columns and actual.keys() == expected.keys()
        assert [doc_id for doc_id in actual if actual[doc_id] != expected[doc_id]] == (
            [154] if name == "pii" else []
        )
    assert set(to_sorted_rows(docs_df, "row", "findings", "matches", "doc")) == {
        ("extra",) * 4
    }
    assert to_sorted_rows(
        pack(spark, docs_df, data_dir).where("start = 0"), "doc_id"
    ) == list(zip(expected))


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
