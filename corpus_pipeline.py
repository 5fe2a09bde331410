"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the steps before have kept, and the folder of stored tables (for labels), and
returns the documents it keeps, with all their columns; the last returns pieces
of packed sequences.  ``run`` stores each step's result and goes on from there,
so a step is never computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetally.llm import exact_dedup, near_duplicates, packing, quality, toxicity
from sharetally.llm.staging import only_ids, passing_tables, staged
from sharetally.llm.vocabulary import tokenizer_file
from sharetally.sources.tables import read_table


def keep_good_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too hard to predict."""
    trusted = read_table(spark, folder, "labels", "doc_id", "quality").where("quality = 1")
    return only_ids(documents, "doc_id", quality.judge(documents, trusted).where("keep"))


def keep_civil_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    model = toxicity.train(documents, read_table(spark, folder, "labels", "doc_id", "toxic"))
    return only_ids(documents, "doc_id", model.score(documents).where(F.col("score") < toxicity.THRESHOLD))


def drop_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one of each set of documents with equal texts."""
    return exact_dedup.drop_exact_duplicates(documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents with nearly equal texts."""
    return near_duplicates.drop_near_duplicates(documents)


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", keep_civil_text),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the stored documents; returns the packed pieces."""
    documents = read_table(spark, folder, "documents")
    for name, step in STAGES:
        with passing_tables(spark):
            documents = staged(step(spark, documents, folder), name.replace(" ", "-"), lasting=True)
    return documents
