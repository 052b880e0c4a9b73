"""Detect license notices with diagonal n-gram matching, as in sequence alignment (Pearson and Lipman, 1988).

Every word trigram in each document is hashed and joined to an index of template trigrams. Each hit is assigned to a
diagonal: its document position minus its template position. An exact copy of a template puts all its hits on one
diagonal, and each inserted or deleted word shifts the remaining hits to an adjacent one. Nearby diagonals are therefore
merged into bands, and each band's span is verified word by word. Only DataFrame operations are used, and only hits
are shuffled, never the document text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.llm.frames import row_key
from rentalmart.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from rentalmart.operators.frames import create_small_df

# Words consist of digits, ASCII letters and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_NGRAM_SCHEMA = "hash long, template int, offset int, gram array<string>"
_TEMPLATE_SCHEMA = "template int, label string, length int, drift int, least double"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BASE_PHRASES + NOTICES,
    ngram_size: int = 3,
    max_gap: int = 4,
    min_score: float = 0.7,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the integer id, `n_words` and license `matches`, sorted by position, for each row of `docs`.

    Each match has zero-based `first_word` and `last_word` positions, the `template` index, its `label` and a `score`:
    the number of words matched in order, divided by the template or span length, whichever is longer. Exact templates
    require a score of 1. Others require `min_score` and allow at most `max_gap` consecutive inserted or deleted words.
    Only A-Z is lowercased, and text is never truncated. The templates are broadcast.

    Null or empty text has no words and no matches. Each row is matched on its own text, even if its id is duplicated
    or null. Other columns are ignored, and empty input produces an empty result.
    """
    ngram_rows, template_rows = [], []
    for index, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.translate(_LOWER_CASE))
        if not words:
            raise ValueError(f"A template of {template.label} has no words.")
        size = min(ngram_size, len(words))
        ngram_rows += [
            (None, index, offset, words[offset : offset + size])
            for offset in range(len(words) - size + 1)
        ]
        thresholds = (
            (0, 1.0) if template.exact else (min(max_gap, len(words) // 4), min_score)
        )
        template_rows.append((index, template.label, len(words), *thresholds))

    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).alias("id"),
        row_key(id_col, text_col),
        F.col(text_col).alias("text"),
    )
    index = create_small_df(spark, ngram_rows, _NGRAM_SCHEMA).withColumn(
        "hash", F.xxhash64("gram")
    )
    hits = _find_ngram_matches(
        texts, index, sorted({len(row[-1]) for row in ngram_rows}) or [ngram_size]
    )
    bands = _merge_diagonal_bands(
        hits, create_small_df(spark, template_rows, _TEMPLATE_SCHEMA)
    )
    matches = (
        _verify_bands(bands)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )

    n_words = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    joined = texts.select("id", "key", n_words.alias("n_words")).join(
        matches, "key", "left"
    )
    return joined.select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _find_ngram_matches(
    texts: DataFrame, ngram_index: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Find template n-grams in each document, comparing the words as well to rule out hash collisions."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    # Wrap in a generator so the text is tokenized once; Spark would inline a plain expression into downstream filters.
    tokenized = texts.select(
        "key",
        F.explode(
            F.array(F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0))
        ).alias("words"),
    )
    positions = tokenized.select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("position")
    )
    positions = positions.select(
        "key",
        "position",
        *(
            F.get("words", F.col("position") + i).alias(f"word_{i}")
            for i in range(max(ngram_sizes))
        ),
    )
    ngrams = positions.withColumn("size", F.explode(F.lit(list(ngram_sizes))))
    words = [
        F.when(F.col("size") > i, F.col(f"word_{i}")) for i in range(max(ngram_sizes))
    ]
    hits = ngrams.join(F.broadcast(ngram_index), F.xxhash64(*words) == F.col("hash"))
    hits = hits.filter(F.slice(F.array(*words), 1, F.col("size")) == F.col("gram"))
    return hits.select("key", "template", "position", "offset", "size")


def _merge_diagonal_bands(hits: DataFrame, template_rules: DataFrame) -> DataFrame:
    """Group hits by diagonal, then merge diagonals within the template's maximum gap (`drift`) into bands."""
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    diagonals = hits.groupBy("key", "template", diagonal).agg(
        F.collect_set(F.struct("position", "offset", "size")).alias("votes")
    )
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    banded = diagonals.join(F.broadcast(template_rules), "template").withColumn(
        "band", F.count_if(is_new_band).over(window)
    )
    return banded.groupBy("key", "template", "band", "label", "length", "least").agg(
        F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes")
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Score each band by the words that match the template in order, and keep bands that reach the minimum score."""

    def extend_alignment(acc: Column, hit: Column) -> Column:
        ends = hit["position"] + hit["size"], hit["offset"] + hit["size"]
        new_words = F.least(
            hit["size"], ends[0] - acc["position"], ends[1] - acc["offset"]
        )
        extended = F.struct(
            (acc["words"] + new_words).alias("words"),
            ends[0].alias("position"),
            ends[1].alias("offset"),
        )
        return F.when(new_words > 0, extended).otherwise(acc)

    initial_state = F.struct(
        *(F.lit(0).alias(name) for name in ("words", "position", "offset"))
    )
    aligned = bands.withColumn(
        "walk", F.aggregate("votes", initial_state, extend_alignment)
    )
    start = F.col("votes")[0]["position"].cast("long")
    end = F.col("walk.position").cast("long")
    score = F.col("walk.words") / F.greatest("length", end - start)
    match = F.struct(
        start.alias("first_word"),
        (end - 1).alias("last_word"),
        "template",
        "label",
        score.alias("score"),
    )
    return aligned.filter(score >= F.col("least")).select("key", match.alias("match"))
