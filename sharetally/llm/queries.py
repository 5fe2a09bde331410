"""The operators over whole stored tables, with production parameters.

Each function takes the session and the folder that holds the tables
(``documents.parquet``, ``pages.parquet`` and so on)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetally.llm import (
    bpe, exact_dedup, hamming_search, lexical_search, line_dedup, near_duplicates, packing, quality, resampling, sharding,
    simhash, toxicity, warc)
from sharetally.llm.vocabulary import tokenizer_file
from sharetally.sources.tables import read_table

SHARDS = tuple(f"shard-{number:03d}" for number in range(96))
HELD_OUT = 2  # the fold of labelled documents that no model sees


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents", "doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.drop("ids")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's set size and its group of near duplicates."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents", "doc_id", "text"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines each document keeps once lines that many share are dropped."""
    return line_dedup.line_bitmaps(read_table(spark, folder, "documents", "doc_id", "text"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that each document is stored on."""
    return sharding.place(read_table(spark, folder, "documents", "doc_id"), SHARDS)


def exact_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each set of equal texts is kept."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages, as read back from the archives they were written to."""
    return warc.archive_round_trip(read_table(spark, folder, "pages", "page_id", "url", "html")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a quarter of the labels is held out to test it."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    model = toxicity.train(documents, read_table(spark, folder, "labels", "doc_id", "toxic").where(toxicity.fold() != HELD_OUT))
    return model.score(documents).select(
        "doc_id", F.coalesce(toxicity.fold() == HELD_OUT, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_documents(read_table(spark, folder, "documents", "doc_id", "text"), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity and whether it is good enough to keep; a
    quarter of the trusted documents is held out to test it."""
    trusted = read_table(spark, folder, "labels", "doc_id", "quality").where((F.col("quality") == 1) & (toxicity.fold() != HELD_OUT))
    return quality.judge(read_table(spark, folder, "documents", "doc_id", "lang", "text"), trusted)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    embeddings = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return hamming_search.nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    index = lexical_search.build_index(read_table(spark, folder, "documents", "doc_id", "text"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark", "item_id", "text"))


def similar_fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of documents with similar ones."""
    return simhash.similar_fingerprints(read_table(spark, folder, "documents", "doc_id", "text"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's weight for resembling the benchmark, and the tenth drawn by it."""
    return resampling.importance_ranks(read_table(spark, folder, "documents", "doc_id", "text"), read_table(spark, folder, "benchmark", "text"))
