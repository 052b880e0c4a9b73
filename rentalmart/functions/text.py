"""Text normalization rules for comparison, storage and sorting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTERS = r"\p{L}\p{Nd}"

# Map lowercase variants that share an uppercase form with another letter (e.g. ı, ſ, ς) to that letter.
_CASE_VARIANTS = "".join(
    letter
    for letter in map(chr, range(0x2000))
    if letter == letter.lower()
    and len(letter.upper()) == 1
    and letter.upper().lower() != letter
)
_CANONICAL_FORMS = "".join(letter.upper().lower() for letter in _CASE_VARIANTS)


def lower_case(text: Column | str) -> Column:
    """Lowercase each character independently of its context.

    Spark's `lower` expands a dotted capital I to two characters, and maps sigma by its position in the
    word. Either could make a substring lowercase differently from the full text.
    """
    return F.lower(
        F.replace(F.replace(text, F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ"))
    )


def fold_case(text: Column | str) -> Column:
    """Case-fold text so letters with the same uppercase form compare equal. Accents and spaces remain significant."""
    return F.translate(lower_case(text), _CASE_VARIANTS, _CANONICAL_FORMS)


def fold_case_sql(expression: str) -> str:
    """Return `fold_case` as a SQL expression string, for use in SQL function bodies."""
    return f"translate(lower(replace({expression}, 'İ', 'i')), '{_CASE_VARIANTS}', '{_CANONICAL_FORMS}')"


def capitalize_words(text: Column | str) -> Column:
    """Capitalize each alphanumeric sequence: "mary-jane o'BRIEN" becomes "Mary-Jane O'Brien".

    Spark's `initcap` only treats spaces as word boundaries.
    """

    def capitalize(segment: Column) -> Column:
        initial = F.left(segment, F.lit(1))
        rest = F.substr(segment, F.lit(2))
        # Preserve letters with no single-character uppercase form, such as ß: "SS" would no longer match it.
        upper_initial = F.when(
            F.length(F.upper(initial)) == 1, F.upper(initial)
        ).otherwise(initial)
        is_word = initial.rlike(f"[{_WORD_CHARACTERS}]")
        return F.when(is_word, F.concat(upper_initial, lower_case(rest))).otherwise(
            segment
        )

    segments = F.regexp_extract_all(
        text, F.lit(f"[{_WORD_CHARACTERS}]++|[^{_WORD_CHARACTERS}]++"), 0
    )
    return F.array_join(F.transform(segments, capitalize), "")


def char_ngrams(text: Column | str, size: int) -> Column:
    """Return the distinct n-grams of `size` code points, or an empty array if the text is shorter."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
    )


def collation_key(text: Column | str, collation: str | None) -> Column:
    """Return a sort key for the given collation, such as "es". Without a collation, it sorts by code point."""
    column = F.col(text) if isinstance(text, str) else text
    return F.collate(column, collation) if collation else column
