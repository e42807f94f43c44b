"""From raw documents to token sequences for training.

Poor and toxic documents go, one of each group of near copies stays, secrets
are marked out, sources are mixed to their target weights in training order,
and the texts are cut into pieces. Every stage is stored before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import grading, mixing, near_duplicates, pieces, secret_ledger
from eventide.session import run_folder
from eventide.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likely good, by a model fitted on the labelled ones."""
    return grading.keep_graded(docs, grading.document_model(spark, sf_dir), grading.GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, by their runs of five words."""
    return near_duplicates.drop_near_duplicates(docs, run_folder(spark, "near-duplicates"), width=5)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return secret_ledger.redact_documents(docs, f"{run_folder(spark, 'secrets')}/ledger")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's target asks, in training order."""
    return mixing.mix_documents(docs, run_folder(spark, "mix"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut texts into the pieces of a public vocabulary, in training order."""
    return pieces.encode_pieces(docs, pieces.read_model(), position_col="position")


STAGES = [
    ("keep good documents", keep_good),
    ("drop near copies", drop_copies),
    ("redact secrets", redact_secrets),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns the encoded documents in training order."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs.orderBy("position")
