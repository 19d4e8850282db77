"""The operators applied to whole tables of a folder (`<folder>/<table>.parquet`)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import (
    decontaminate,
    divergence,
    hosts,
    language,
    neardup,
    ngram_join,
    packing,
    search,
    secrets,
    substrings,
    toxicity,
    vector_codes,
)
from lakeload.llm.storage import saved

URL_RULES = (
    hosts.Rule("allow", "org"),
    hosts.Rule("block", "example.org", "/es/"),
    hosts.Rule("block", "example.org", "/en/1"),
    hosts.Rule("allow", "com", "/fr/"),
    hosts.Rule("block", "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(of: int) -> Column:
    """A fixed division of the documents into `of` parts by their ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern matches, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents"), keep=["doc_id"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url. A page counts as bad if its label says low quality or toxic."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    labels = table(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad")
    )
    return hosts.judge_urls(pages, pages.join(labels, "page_id"), URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has seen three quarters of them at most."""
    docs = table(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    model = language.fit_languages(docs.where("not held_out"))
    return language.identify_languages(docs, model, ["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, by a model that has seen four fifths of the labels at most."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.where("not held_out"), labels)
    return toxicity.score_toxicity(docs, model, ["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles, and which document of each is kept."""
    found = neardup.near_duplicates(table(spark, folder, "documents"), width=3, percent=85)
    return found.drop("text_key")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in windows of ten words of a benchmark item."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur more than once, as a digest of what is kept."""
    found = substrings.remove_repeated(table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar documents of every document whose id is divisible by 20, among all documents."""
    docs = table(spark, folder, "documents")
    return search.similar_documents(docs, docs.where("doc_id % 20 = 0"))


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of every source is from others of its language, and its 200 most telling terms."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding in hex, its squared error, that of all with its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(table(spark, folder, "embeddings"), keep=["vec_id", "label"])
    coded = saved(codes, "vector_codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    written = ",".join(map(str, books.reshape(-1).tolist()))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(written), 256).alias("codebooks_sha256"),
    )


def similar_ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 of 100 five-word n-grams."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))
