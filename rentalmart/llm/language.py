"""Language identification using a recurrent network whose per-byte predictions are pooled per document.

Each text is processed in windows that overlap by a context margin, so memory use is independent of text length and
predictions are independent of neighbouring rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.llm.arrays import (
    flatten_bytes,
    list_array,
    iter_chunks,
    run_offsets,
    span_indices,
)
from rentalmart.llm.frames import deterministic_uniform, unpack_row, pack_row
from rentalmart.llm.gru import PADDING, BidirectionalGRU, train
from rentalmart.operators.frames import create_small_df
from rentalmart.operators.numbering import top_n_per_group

UNDETERMINED = "und"

_WINDOW, _MARGIN = 384, 16
_INFERENCE_BATCH_SIZE = 512
_CHUNK_BYTES = 4 << 20
_TRAINING_WINDOW, _TRAINING_BATCH = 48, 128
_PREDICTION_SCHEMA = "lang string, score double, spans array<struct<first_byte: long, n_bytes: long, lang: string>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and network hyperparameters.

    The sample has at most `documents_per_language` distinct texts per language. Each contributes one excerpt of at most
    `excerpt_characters` from a random offset. Input with more than `most_languages` languages is rejected.
    """

    documents_per_language: int = 1000
    excerpt_characters: int = 1024
    most_languages: int = 256
    units: int = 8
    steps: int = 300
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each of its labels. `network` is None if `languages` is empty."""

    languages: tuple[str, ...]
    network: BidirectionalGRU | None

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's most likely language, its mean probability over all bytes, and the language spans."""
        data, offsets = flatten_bytes(texts)
        window_counts = -(-np.diff(offsets) // _WINDOW)
        window_to_text = np.repeat(np.arange(len(texts)), window_counts)
        window_starts = (
            offsets[window_to_text]
            + span_indices(np.zeros_like(window_counts), window_counts) * _WINDOW
        )
        pooled = np.zeros((len(texts), len(self.languages)))
        labels = [np.empty(0, np.int16)]
        for batch_start in range(0, len(window_to_text), _INFERENCE_BATCH_SIZE):
            text_indices = window_to_text[
                batch_start : batch_start + _INFERENCE_BATCH_SIZE
            ]
            positions = (
                window_starts[batch_start : batch_start + _INFERENCE_BATCH_SIZE]
                + np.arange(-_MARGIN, _WINDOW + _MARGIN)[:, None]
            )
            in_bounds = (positions >= offsets[text_indices]) & (
                positions < offsets[text_indices + 1]
            )
            symbols = np.where(
                in_bounds, data.take(positions, mode="clip"), np.int16(PADDING)
            )
            output_mask = in_bounds[_MARGIN:-_MARGIN]
            probabilities = (
                self.network.probabilities(symbols)[_MARGIN:-_MARGIN]
                * output_mask[:, None]
            )
            np.add.at(pooled, text_indices, probabilities.sum(axis=0).T)
            labels.append(_argmax_labels(probabilities).T[output_mask.T])

        language_names = pa.array(self.languages)
        labels = np.concatenate(labels)
        span_offsets = np.union1d(run_offsets(labels), offsets)
        text_indices = np.searchsorted(offsets, span_offsets[:-1], side="right") - 1
        span_fields = [
            span_offsets[:-1] - offsets[text_indices],
            np.diff(span_offsets),
            language_names.take(labels[span_offsets[:-1]]),
        ]
        spans = pa.StructArray.from_arrays(
            span_fields, ["first_byte", "n_bytes", "lang"]
        )
        scores = np.round(pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 0.5), 4)
        prediction_fields = [
            language_names.take(pooled.argmax(axis=1)),
            scores,
            list_array(spans, np.searchsorted(span_offsets, offsets)),
        ]
        return pa.StructArray.from_arrays(prediction_fields, ["lang", "score", "spans"])


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on a bounded, deduplicated sample of the texts that have a language label and at least one letter.

    The sample and model depend only on those texts and labels. If no rows qualify, the model has no languages.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    labelled = labelled.filter(F.col("lang").isNotNull() & _has_letter("text"))
    labelled = labelled.withColumn(
        "lot", deterministic_uniform("text", F.lit(config.seed))
    )
    language_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .head(config.most_languages + 1)
    )
    if len(language_counts) > config.most_languages:
        raise ValueError(
            f"Column {lang_col} holds more than {config.most_languages} languages."
        )
    if not language_counts:
        return LanguageModel((), None)

    # Downsample to slightly above the target size first, to avoid shuffling all of a language's texts to one task.
    fractions = [
        (name, (1.5 * config.documents_per_language + 30) / count)
        for name, count in language_counts
    ]
    with_fractions = labelled.join(
        F.broadcast(
            create_small_df(docs.sparkSession, fractions, "lang string, share double")
        ),
        "lang",
    )
    start = (
        F.pmod(
            F.hash("text"),
            F.greatest(F.length("text") - config.excerpt_characters + 1, F.lit(1)),
        )
        + 1
    )
    excerpts = with_fractions.filter("lot < share").select(
        "lang",
        "lot",
        F.col("text").substr(start, F.lit(config.excerpt_characters)).alias("excerpt"),
    )
    sample = top_n_per_group(
        excerpts.distinct(), ["lang"], ["lot"], config.documents_per_language
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("position", "ascending")])

    languages = pc.unique(sample["lang"])
    rng = np.random.default_rng(config.seed)
    batches = _generate_training_batches(
        sample["excerpt"], pc.index_in(sample["lang"], languages).to_numpy(), rng
    )
    network = train(
        BidirectionalGRU.untrained(len(languages), config.units, rng),
        batches,
        config.steps,
    )
    return LanguageModel(tuple(languages.to_pylist()), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `lang_spans`, predicted from the full text alone.

    `score` is the mean probability of `lang_pred` over all bytes; ties go to the language that sorts first.
    `lang_spans` segments the UTF-8 bytes by most likely language. Texts that are null or have no letters get `und`,
    score 0 and no spans, as do all texts if the model has no languages. Rows are processed independently without a
    shuffle, so duplicate rows and empty tables pass through.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(model.judge, iter_chunks(texts, _CHUNK_BYTES))

    # Mark the UDF as nondeterministic so that filtering on its result doesn't run inference twice.
    prediction = (
        predict.asNondeterministic()(text_col)
        if model.languages
        else F.lit(None).cast(predict.returnType)
    )
    scored_docs = docs.select(
        pack_row(),
        _has_letter(text_col).alias("has_letter"),
        prediction.alias("verdict"),
    )
    prediction = F.when(F.col("has_letter"), F.col("verdict"))
    return unpack_row(
        scored_docs,
        lang_pred=F.coalesce(prediction["lang"], F.lit(UNDETERMINED)),
        score=F.zeroifnull(prediction["score"]),
        lang_spans=F.coalesce(prediction["spans"], F.array()),
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    least_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows, unchanged, for which `identify_languages` finds a language with score >= `least_score`."""
    scored_docs = identify_languages(
        docs.select(F.col(text_col).alias("text"), pack_row()), model
    )
    return unpack_row(
        scored_docs.filter((F.size("lang_spans") > 0) & (F.col("score") >= least_score))
    )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _argmax_labels(probabilities: np.ndarray) -> np.ndarray:
    """Compute the argmax over the label axis. NumPy's `argmax` is slow on short axes."""
    labels = np.zeros(probabilities[:, 0].shape, np.int16)
    max_probabilities = probabilities[:, 0].copy()
    for label in range(1, probabilities.shape[1]):
        np.putmask(labels, probabilities[:, label] > max_probabilities, label)
        np.maximum(max_probabilities, probabilities[:, label], out=max_probabilities)
    return labels


def _generate_training_batches(
    excerpts: pa.ChunkedArray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of training windows indefinitely, sampling languages uniformly. Excerpts must be sorted by label.

    One in four windows switches to another excerpt partway through, so that the network learns per-position labels.
    """
    data, offsets = flatten_bytes(excerpts)
    language_offsets = run_offsets(labels)
    steps = np.arange(_TRAINING_WINDOW)[:, None]

    def sample_windows() -> tuple[np.ndarray, np.ndarray]:
        label = rng.integers(len(language_offsets) - 1, size=_TRAINING_BATCH)
        excerpt_indices = rng.integers(
            language_offsets[label], language_offsets[label + 1]
        )
        start = offsets[excerpt_indices]
        end = offsets[excerpt_indices + 1]
        positions = (
            rng.integers(start, np.maximum(end - _TRAINING_WINDOW, start) + 1) + steps
        )
        return (
            np.where(
                positions < end, data.take(positions, mode="clip"), np.int16(PADDING)
            ),
            label,
        )

    while True:
        before_switch = steps < rng.integers(
            1, 4 * _TRAINING_WINDOW, size=_TRAINING_BATCH
        )
        yield tuple(
            np.where(before_switch, first, second)
            for first, second in zip(sample_windows(), sample_windows())
        )
