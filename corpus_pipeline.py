"""Pipeline that turns raw documents into a balanced, deduplicated and tokenized training corpus.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every stage except the last
preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.llm import bpe, language, minhash, mixing, substrings
from rentalmart.llm.frames import read_table, store, unpack_row, pack_row
from rentalmart.workspace import short_lived_tables


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents, then drop documents with no letters or no dominant language.

    Null and empty texts are dropped. If no document is labelled, no language can be identified and the result is empty.
    """
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Documents without words are always kept."""
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 50 words or more, and drop documents that lose all their words.

    `n_chars` is recomputed for modified documents. All others, including null and empty ones, pass through unchanged.
    """
    deduped_df = substrings.remove_repeated_passages(
        docs.select("doc_id", "text", pack_row(without="text"))
    )
    retained_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_row(retained_df, text=F.col("text"), n_chars=n_chars)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Draw a sample balanced by source, language and topic. A null source or language is treated as its own group."""
    sampled_df = mixing.balanced_sample(
        docs.select("doc_id", "text", "lang", "source", pack_row(without="text"))
    )
    return unpack_row(sampled_df, text=F.col("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. The job fails if the ids don't decode to the original text."""
    encoded_df = bpe.encode_and_decode(
        docs.select("text", pack_row(without="text")), bpe.load_ranks()
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    token_ids = F.when(is_lossless, F.col("token_ids")).otherwise(
        F.raise_error("A text isn't valid UTF-8.")
    )
    n_tokens = F.size("token_ids").cast("long")
    return unpack_row(encoded_df, token_ids=token_ids, n_tokens=n_tokens).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with short_lived_tables(spark):
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            docs = store(
                stage(spark, docs, sf_dir), lasting=stage_number == len(STAGES)
            )
    return docs
