"""Prepare a document table for training: five stages, each written before the next one reads it.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/path/to/tables")

The folder holds documents.parquet (doc_id, text, lang, source, n_chars) and benchmark.parquet (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.decontaminate import drop_contaminated
from lakeload.llm.jobs import table, tokenizer_file
from lakeload.llm.language import UNKNOWN, fit_languages, identify_languages
from lakeload.llm.neardup import drop_near_duplicates
from lakeload.llm.packing import pack_documents
from lakeload.llm.secrets import mask_secrets
from lakeload.llm.storage import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter: no language can be told for them.

    Without labelled documents to learn from, all stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    judged = identify_languages(docs, model, docs.columns)
    return judged.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; the documents stay, with their new length."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents; returns a row per packed piece."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
