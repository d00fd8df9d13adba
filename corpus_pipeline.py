"""Documents made ready for language-model training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
stored before the next stage reads it.  All but the last return the columns of
``documents``.  ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgtrace.llm import decontamination, pieces, quality_model, repeated_text, simhash
from pkgtrace.llm.jobs import tokenizer_file
from pkgtrace.llm.shared_files import store


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a model fitted on the labelled ones rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_model.keep_good(docs, quality_model.fit(docs, labels))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with similar fingerprints."""
    return simhash.one_per_group(docs)


def unrepeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    left = repeated_text.without_repeated(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain benchmark text."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of the texts, where each piece ends, and the text they decode to."""
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), carry=("doc_id", "lang", "source"))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_near_duplicates),
    ("repeated text", unrepeated_text),
    ("contamination", uncontaminated),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one stored."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
