"""Prepares the documents table for training: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import decontamination, language, packing, secrets, similar_documents
from forecourt.operators.joins import bounded_broadcast
from forecourt.operators.lineage import materialize


# Rows that Spark hands to Python at once. Documents can be long, and its default of
# 10,000 would hold tens of megabytes of text in several copies per task.
ROWS_AT_ONCE = "1000"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; learn the languages from the labelled documents.

    As the first stage, it also sets how many rows go to Python at once in this session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return (language.identify(docs, language.fit(docs)).where("not rejected")
            .select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    groups = similar_documents.similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(bounded_broadcast(materialize(groups)), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = materialize(found.where("n_hit > 0").select("doc_id"))
    return docs.join(bounded_broadcast(hit), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return (secrets.redact(secrets.find_secrets(docs)).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("similar documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret redaction", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
