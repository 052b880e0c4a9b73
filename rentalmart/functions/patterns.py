"""Convert search terms to LIKE patterns.

In a search term, `%` matches any sequence of characters, `_` matches one character, and a backslash
escapes any character that follows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentalmart.functions.text import fold_case

# Spark's LIKE rejects a backslash before an ordinary character. Replacing each match of ESCAPE_PATTERN
# with ESCAPE_REPLACEMENT strips those backslashes and preserves valid escapes.
ESCAPE_PATTERN = r"(?s)(\\[%_\\])|\\(.)"
ESCAPE_REPLACEMENT = "$1$2"


def search_pattern(search_term: Column | str) -> Column:
    """Build a LIKE pattern that matches `search_term` anywhere in case-folded text. A null term matches any text."""
    contains_pattern = F.concat_ws("", F.lit("%"), fold_case(search_term), F.lit("%"))
    return F.regexp_replace(contains_pattern, ESCAPE_PATTERN, ESCAPE_REPLACEMENT)


def extract_literal_segments(pattern: Column | str) -> Column:
    """Return the unescaped literal segments between a pattern's wildcards. Any matching text contains them all."""
    segments = F.regexp_extract_all(pattern, F.lit(r"(?s)(?:[^%_\\]++|\\.)++"), 0)
    return F.transform(
        segments, lambda segment: F.regexp_replace(segment, r"(?s)\\(.)", "$1")
    )
