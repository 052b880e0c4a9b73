"""Pattern-matching and fuzzy text joins.

To avoid a cross join, each derives blocking keys that any matching pair must share, joins on them, and verifies
the candidate pairs, so no match is missed. The texts on each side must be distinct and non-null.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.functions.bits import bit_mask
from rentalmart.functions.patterns import extract_literal_segments
from rentalmart.functions.text import char_ngrams
from rentalmart.operators.frames import union_with_label
from rentalmart.operators.skew import (
    grid_join,
    build_lookup_table,
    repartition_for_parallelism,
)
from rentalmart.workspace import materialize

# Each literal segment of a pattern is split into n-grams, using the largest of these sizes that fits.
_NGRAM_SIZES = (16, 8, 4, 2, 1)

# The 64-bit words of the bitmap into which a text's trigrams are hashed.
_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")

# Trigrams are paired within hash classes. This is the minimum required overlap per class of a text.
_SHARED_PER_CLASS = 8


def like_join(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each row of `texts` to every LIKE `pattern` that its `text` matches.

    A pattern is only tested against texts that contain its rarest n-gram. This requires at least one literal
    character, so wildcard-only patterns return no matches.
    """
    is_match = F.coalesce(F.contains("text", "plain"), F.like("text", "pattern"))
    return (
        like_candidates(patterns, texts)
        .filter(is_match)
        .select("pattern", *texts.columns)
    )


def like_candidates(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the candidate pairs that `like_join` verifies."""
    segments = repartition_for_parallelism(patterns, "pattern").select(
        "pattern", F.explode(extract_literal_segments("pattern")).alias("run")
    )
    longest_ngrams = F.coalesce(
        *(
            F.when(F.length("run") >= length, char_ngrams("run", length))
            for length in _NGRAM_SIZES
        )
    )
    pattern_ngrams = materialize(
        segments.select("pattern", F.explode_outer(longest_ngrams).alias("piece"))
    )

    text_ngrams = F.concat(*(char_ngrams("text", length) for length in _NGRAM_SIZES))
    postings = repartition_for_parallelism(texts, "text").withColumn(
        "piece", F.explode_outer(text_ngrams)
    )
    postings = materialize(
        postings.join(
            build_lookup_table(pattern_ngrams, ["piece"]), "piece", "left_semi"
        )
    )

    # LIKE compiles a regex for every row. Most patterns are a plain '%text%', which only needs a substring check.
    substring = F.nullif(
        F.regexp_extract("pattern", r"\A%([^%_\\]+)%\z", 1), F.lit("")
    ).alias("plain")
    ngram_counts = pattern_ngrams.join(
        build_lookup_table(postings, ["piece"], F.count("*").alias("texts")),
        "piece",
        "left",
    )
    rarest_ngrams = ngram_counts.groupBy("pattern").agg(
        F.min_by("piece", F.zeroifnull("texts")).alias("piece"), substring
    )
    return grid_join(postings, materialize(rarest_ngrams), "piece")


def trigram_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return (left, right, similarity) for each pair of `text` values with a similarity of at least `threshold`.

    Similarity is the Jaccard index of the trigram sets. A positional filter keeps only the `trigram_candidates`
    whose key occurs early enough to still reach the required overlap (Xiao, Wang, Lin and Yu, WWW 2008).
    A bitmap filter prunes nearly all other non-matching pairs within the join itself, since each differing bit
    implies a trigram that they don't share (Sandes, Teodoro and Melo, Information Systems 2020).
    """
    numerator, denominator = _as_ratio(threshold)
    total_size = F.col("sizes")

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap.cast("long") * (numerator + denominator) >= total_size * numerator
        )

    hamming_distance = sum(
        F.bit_count(F.col(f"left_{word}").bitwiseXOR(F.col(f"right_{word}")))
        for word in _BITMAP_COLUMNS
    )
    overlap = F.size(F.array_intersect(char_ngrams("left", 3), char_ngrams("right", 3)))
    return (
        trigram_candidates(left, right, threshold)
        .withColumn("sizes", F.col("left_size") + F.col("right_size"))
        .filter(
            meets_threshold(
                F.least(
                    "left_most",
                    "right_most",
                    F.shiftright(total_size - hamming_distance, 1),
                )
            )
        )
        .groupBy("left", "right")
        .agg(F.max(total_size).alias("sizes"))
        .filter(meets_threshold(overlap))
        .select("left", "right", (overlap / (total_size - overlap)).alias("similarity"))
    )


def trigram_candidates(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return text pairs that share a blocking key made of two of their rarest trigrams (Wang et al., SIGMOD 2016).

    Trigrams are sorted by ascending frequency and hashed into n classes. Of the first n + 1 that two similar texts
    share, two are in the same class, and all lie within a short prefix of both. Longer texts have more classes, so the
    key count grows only linearly with length. Each side also has its `size`, its bitmap, and `most`, the maximum
    overlap possible for this key.
    """
    numerator, denominator = _as_ratio(threshold)
    size = F.col("size")
    num_classes = F.col("classes")
    is_left = F.col("side") == "left"

    def get_band(overlap: Column) -> Column:
        """Return the base-4 logarithm of the class count for a right-side text with this required overlap."""
        return F.shiftright(
            F.length(F.bin(F.floor(overlap / _SHARED_PER_CLASS))) - 1, 1
        )

    min_overlap = F.ceil(size * numerator / denominator)
    bands = F.when(
        is_left,
        F.sequence(get_band(min_overlap * numerator / denominator), get_band(size)),
    ).otherwise(F.array(get_band(min_overlap)))
    trigram_sets = _sort_trigrams_by_frequency(
        union_with_label(
            "side", {"left": left.select("text"), "right": right.select("text")}
        )
    )
    banded = trigram_sets.withColumn("band", F.explode(bands)).withColumn(
        "classes", F.pow(4.0, "band").cast("int")
    )
    # Append an empty sentinel trigram, so texts that only need to share one trigram still have two in common.
    prefix = F.slice(
        F.array_append("ordered", ""),
        1,
        (size - min_overlap + 1 + num_classes).cast("int"),
    )
    class_trigrams = F.filter(
        prefix, lambda trigram: F.pmod(F.hash(trigram), num_classes) == F.col("class")
    )
    blocking_keys = materialize(
        banded.withColumn("class", F.explode(F.sequence(F.lit(0), num_classes - 1)))
        .withColumn("members", class_trigrams)
        .select("*", F.posexplode_outer("members").alias("place", "later"))
        .withColumn(
            "most",
            num_classes
            + size
            + 1
            - F.array_position(F.array_append("ordered", ""), F.col("later")),
        )
        .withColumn("earlier", F.explode(F.slice("members", 1, F.col("place"))))
        .select(
            "side",
            F.xxhash64("classes", "earlier", "later").alias("key"),
            "text",
            "size",
            "most",
            *_BITMAP_COLUMNS,
        )
    )

    def select_side(side: str) -> DataFrame:
        prefixed_cols = [
            F.col(column).alias(f"{side}_{column}")
            for column in ("size", "most", *_BITMAP_COLUMNS)
        ]
        return blocking_keys.filter(F.col("side") == side).select(
            "key", F.col("text").alias(side), *prefixed_cols
        )

    return grid_join(select_side("left"), select_side("right"), "key")


def _as_ratio(threshold: float) -> tuple[int, int]:
    """Convert the threshold to an integer ratio, so pairs exactly on it aren't lost to floating-point error."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()


def _sort_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Return each text with its trigrams sorted rarest first (`ordered`), plus their set's `size` and bitmap."""
    tokens = repartition_for_parallelism(texts, "text").withColumn(
        "gram", F.explode_outer(char_ngrams("text", 3))
    )
    frequencies = materialize(tokens.groupBy("gram").count())
    bit = bit_mask(F.hash("gram"))
    word_index = F.pmod(F.shiftright(F.hash("gram"), 6), len(_BITMAP_COLUMNS))
    return (
        tokens.join(frequencies, "gram")
        .groupBy(*texts.columns)
        .agg(
            F.count("*").alias("size"),
            F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias(
                "ordered"
            ),
            *(
                F.bit_or(F.when(word_index == i, bit).otherwise(0)).alias(word)
                for i, word in enumerate(_BITMAP_COLUMNS)
            ),
        )
    )


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return (left, right, distance) for each pair of `text` values within Levenshtein distance `max_distance`.

    Each right-side text is split into `max_distance` + 1 segments. The edits leave at least one intact and shift it
    by at most `max_distance` positions (Li, Deng, Wang and Feng, VLDB 2012), so each text has a fixed number of keys.
    """
    length = F.col("length")
    segment_index = F.col("number")

    def extract_segment(shift: Column) -> Column:
        start, end = (
            F.floor(length * i / (max_distance + 1)).cast("int")
            for i in (segment_index, segment_index + 1)
        )
        return F.when(
            start + shift >= 0, F.substring("text", start + shift + 1, end - start)
        ).alias("segment")

    segment_indices = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    offsets = F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))
    segments = right.withColumn("length", F.length("text")).withColumn(
        "number", segment_indices
    )
    probes = (
        left.withColumn("longer_by", offsets)
        .withColumn("shift", offsets)
        .withColumn("number", segment_indices)
    )
    probes = probes.withColumn("length", F.length("text") + F.col("longer_by"))

    join_keys = ["length", "number", "segment"]
    return (
        probes.select(
            F.col("text").alias("left"),
            length,
            segment_index,
            extract_segment(F.col("shift")),
        )
        .join(
            segments.select(
                F.col("text").alias("right"),
                length,
                segment_index,
                extract_segment(F.lit(0)),
            ),
            join_keys,
        )
        .select(
            "left",
            "right",
            F.levenshtein("left", "right", max_distance).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )
