"""Tests for the corpus pipeline stages on synthetic cases, edge-case rows and empty input."""

import pytest

import corpus_pipeline
from tests.helpers import rows
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_stage_outputs_propagate_downstream(spark, tmp_path, monkeypatch):
    passage = generate_text(100, 55)
    clean_docs = [
        (n, generate_text(n, 120, lang), lang, "web")
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    dirty_docs = [
        (50, "1234 5678"),
        (51, clean_docs[0][1]),
        (52, replace_words(clean_docs[2][1], 60)),
        (53, f"{generate_text(53, 90)}\n{passage}"),
        (54, passage),
    ]
    make_documents_df(spark, clean_docs + dirty_docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    stage_inputs = {}

    def spy_on_stage(name):
        def run_stage(spark, docs_df, data_dir):
            assert docs_df.filter("n_chars != length(text)").isEmpty()
            stage_inputs[name] = dict(rows(docs_df.select("doc_id", "text")))
            return STAGES[name](spark, docs_df, data_dir)

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(spy_on_stage, STAGES)))
    result_df = corpus_pipeline.run(spark, str(tmp_path))

    assert stage_inputs["language_id"].keys() - stage_inputs["near_dedup"].keys() == {
        50
    }
    assert stage_inputs["near_dedup"].keys() - stage_inputs[
        "substring_dedup"
    ].keys() == {51, 52}
    assert stage_inputs["mixing"] == {doc[0]: doc[1] for doc in clean_docs} | {
        53: f"{generate_text(53, 90)}\n"
    }
    assert (
        15 < len(stage_inputs["tokenize"]) < 35
        and stage_inputs["tokenize"].items() < stage_inputs["mixing"].items()
    )
    assert sorted(
        row.doc_id for row in result_df.filter("n_tokens > 0").collect()
    ) == sorted(stage_inputs["tokenize"])


@pytest.mark.parametrize(
    "docs",
    [[(*row, "en") for row in make_edge_case_rows()] + make_edge_case_rows()[:9], []],
    ids=["odd", "empty"],
)
@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_input_columns(spark, name, docs):
    docs_df = with_conflicting_columns(make_documents_df(spark, docs))
    result_df = STAGES[name](spark, docs_df, "")
    if name == "tokenize":
        assert result_df.dtypes == [
            *docs_df.drop("text").dtypes,
            ("token_ids", "array<int>"),
            ("n_tokens", "bigint"),
        ]
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert {(row.row, row.score, row.n_words) for row in result_df.collect()} == (
        {("mine",) * 3} if docs else set()
    )
