"""Helpers for building small test corpora with edge cases. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from rentalmart.operators.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "node",
    "label",
    "size",
    "block",
    "rank",
    "position",
    "cell",
    "lot",
    "score",
    "kept",
    "n_words",
    "verdict",
    "payload",
    "original",
    "a.b",
)

SYLLABLES = {
    "en": ["th", "ing", "wh", "ed", "ly", "ou"],
    "de": ["sch", "ü", "keit", "pf", "ung", "ß"],
    "ru": ["ов", "ж", "ны", "ст", "я", "ко"],
}


def generate_text(seed, num_words, lang="en"):
    """Generate a deterministic, seed-specific sequence of pseudo-words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows():
    """Return (doc_id, text) rows covering nulls, blanks, duplicates, special characters and a very long text."""
    return [
        (900, None),
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (904, "one"),
        (905, "ONE"),
        (906, "É é"),
        (907, "a\x00b\x1fc\xa0d e \U0001f600"),
        (None, generate_text(-1, 60)),
        (None, None),
        (-(2**63), generate_text(-2, 60)),
        (2**63 - 1, generate_text(-3, 60)),
        (908, generate_text(-4, 60)),
        (908, generate_text(-4, 60)),
        (909, generate_text(-5, 60)),
        (909, generate_text(-6, 60)),
        (910, generate_text(-7, 60_000)),
    ]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_small_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_sample_rows(folder, table, *columns):
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def compute_component_ids(ids, edges):
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
