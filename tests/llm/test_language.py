"""Tests for language identification: finite-difference gradient checks and predictions on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentalmart.llm import jobs
from rentalmart.llm.gru import PADDING, BidirectionalGRU
from rentalmart.llm.language import (
    TrainingConfig,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.helpers import collect_multiset, rows
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELLED_DOCS = [
    (n, generate_text(n, 30, lang), lang) for n, lang in enumerate([*SYLLABLES] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(
            spark, LABELLED_DOCS + make_edge_case_rows() + [(99, "123", "xx")]
        ),
        TrainingConfig(steps=80),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGRU(
        *(
            param.astype(float)
            for param in BidirectionalGRU.untrained(labels=3, units=4, random=rng)
        )
    )
    batch = rng.choice([1, 2, 3, PADDING], size=(7, 5)), rng.integers(3, size=(7, 5))
    for name, gradient in network.gradients(*batch)[1]._asdict().items():
        step = rng.normal(size=gradient.shape) * 1e-6
        perturbed_networks = (
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        loss_plus, loss_minus = (
            perturbed.gradients(*batch)[0] for perturbed in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_classifies_held_out_documents_accurately(spark, sample):
    true_labels = dict(read_sample_rows(sample, "documents", "doc_id", "lang"))
    result = jobs.predict_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in result)


def test_scores_long_text_without_truncation(spark, model):
    german_text = generate_text(50, 2000, "de")
    russian_text = generate_text(51, 30_000, "ru")
    row = identify_languages(
        make_documents_df(spark, [(1, f"{german_text} {russian_text}", "de")]), model
    ).first()
    num_bytes = len(row.text.encode())
    assert (row.lang_pred, row.score) == (
        "ru",
        pytest.approx(len(russian_text.encode()) / num_bytes, abs=0.02),
    )
    assert sum(span.n_bytes for span in row.lang_spans) == num_bytes
    assert row.lang_spans[-1].first_byte == pytest.approx(
        len(german_text.encode()), abs=5
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() + [(1, "12 ½ ! 😀")])
    )
    predictions = identify_languages(docs_df, model)
    undetermined = predictions.filter("lang_pred = 'und' AND score = 0").select(
        "doc_id"
    )
    assert set(rows(undetermined)) == {(1,), (900,), (901,), (902,), (903,), (None,)}
    assert set(
        rows(predictions.filter("doc_id IN (908, 910)").select("lang_pred"))
    ) == {("en",)}
    assert collect_multiset(
        drop_unidentified(docs_df, model, least_score=0)
    ) == collect_multiset(docs_df.filter(F.col("text").rlike(r"\p{L}")))


def test_drops_text_without_dominant_language(spark, model):
    mixed_text = " ".join(
        generate_text(60, 200, lang).encode()[:900].decode(errors="ignore")
        for lang in SYLLABLES
    )
    filtered_df = drop_unidentified(
        make_documents_df(spark, [(1, mixed_text), (2, generate_text(61, 5))]), model
    )
    assert rows(filtered_df.select("doc_id")) == [(2,)]


def test_model_depends_only_on_labelled_texts(spark, model):
    retrained = fit_language_model(
        make_documents_df(spark, [(0, *row[1:]) for row in LABELLED_DOCS[::-1] * 2]),
        TrainingConfig(steps=80),
    )
    assert retrained.languages == model.languages == ("de", "en", "ru")
    assert all(map(np.array_equal, retrained.network, model.network))


def test_handles_empty_inference_and_training_data(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
    predictions = identify_languages(
        make_documents_df(spark, LABELLED_DOCS),
        fit_language_model(make_documents_df(spark, [])),
    )
    assert set(rows(predictions.select("lang_pred", "score"))) == {("und", 0)}
