"""Coarse keyword-based topic classification for corpora without topic labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TOPIC = "general"

# Keywords that indicate a type of web content regardless of language. Matched as case-sensitive literal substrings.
TOPIC_KEYWORDS = {
    "code": (
        "API_KEY",
        "api_key",
        "token=",
        "password",
        "();",
        "):\n",
        "#include",
        "</",
    ),
    "contact": ("@", "mailto:", "tel:", "Tel.", "Phone", "phone"),
    "legal": (
        "License",
        "license",
        "Licence",
        "licence",
        "Lizenz",
        "Copyright",
        "©",
        "rights reserved",
    ),
    "navigation": (" | ", " » ", " > ", "http://", "https://"),
}


def classify_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the topic with the most distinct keyword matches in the full text. Ties go to the first topic listed.

    Text that is null, empty or has no matches is classified as `general`.
    """
    topics = [DEFAULT_TOPIC, *keywords]
    match_counts = [
        reduce(add, (text.contains(keyword).cast("int") for keyword in keywords[topic]))
        for topic in keywords
    ]
    # Encode the match count and topic index in one integer, so the text is scanned only once per keyword.
    best_score = F.greatest(
        F.lit(0),
        *(
            count * len(topics) - index
            for index, count in enumerate(match_counts, start=1)
        ),
    )
    return F.lit(topics)[F.pmod(-best_score, F.lit(len(topics)))]
