"""Jobs that run each operator over a full corpus table and return one summary row per input row.

The corpus directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `embeddings.parquet` (vec_id,
embedding, label) and `pages.parquet` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.llm import (
    bpe,
    capture_index,
    language,
    licenses,
    minhash,
    mixing,
    neighbours,
    sharding,
    warc,
)
from rentalmart.llm.embedding_duplicates import near_duplicate_embeddings
from rentalmart.llm.frames import read_table
from rentalmart.llm.license_templates import BASE_PHRASES, NOTICES
from rentalmart.llm.substrings import remove_repeated_passages
from rentalmart.llm.topics import classify_topic
from rentalmart.workspace import new_scratch_path


def shard_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shard row counts differ by at most one.

    The `law` column names this balancing guarantee. Shard assignment also depends on the other rows, so it cannot be
    guaranteed for a larger hash ring, and `grown_shard` is null.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, num_shards).select(
        *docs.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity of at least 0.8 on four-word shingles."""
    return minhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), minhash.LSHForest(shingle_words=4)
    )


def tokenize_and_decode(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), bpe.load_ranks(ranks_file)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def search_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_every == 0), embeddings
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in a new directory, read them back, and return each record's index entry."""
    manifest = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark, "archives"),
    )
    index = capture_index.build_index(warc.read_archives(manifest, payloads=False))
    return capture_index.resolve_revisits(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").alias("refers_to"),
        "url_key",
        "position",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a balanced sample of documents with their stratum, estimated token count and sampling probability."""
    topic = classify_topic(F.col("text"))
    token_count = mixing.estimated_tokens(F.col("text"))
    sampled_docs = mixing.balanced_sample(read_table(spark, data_dir, "documents"))
    return sampled_docs.select(
        "doc_id",
        "source",
        "lang",
        topic.alias("topic"),
        token_count.alias("n_tokens"),
        "probability",
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component within its label, using a cosine similarity of at least 0.93."""
    return near_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's removed word count and a digest of what remains."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and best score, with the count and range of its base phrase matches."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), BASE_PHRASES + NOTICES
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.zeroifnull(F.array_max("matches.score")).alias("score"),
    )
