"""Find benchmark passages in documents with a prefix-filtered join.

A benchmark item is cut into windows of a few words. All shingles of a window must occur in a document that holds it,
so it is enough to look for one, and the rarest in the documents gives the fewest candidates. A
candidate must leave room for the whole window before and after that shingle, and is then compared word by
word. Only Spark expressions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.storage import saved, text_key

#: What parts words: every ASCII character but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE = 3
#: Windows that one join sends to every task; more of them take more joins.
MOST_BROADCAST = 100_000


def words_of(text: Column) -> Column:
    """Words in order, A-Z in lower case; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), BETWEEN), "")


def _shingle(words: str, at: str) -> Column:
    """Hash of the shingle that starts at place `at` (from 0); a text's last ones are shorter."""
    return F.expr(f"xxhash64({', '.join(f'get({words}, {at} + {i})' for i in range(SHINGLE))})")


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of `size` words of the items (item_id, text): window_id, words, items.

    An item with fewer words, but not none, is one window.
    """
    worded = items.select("item_id", words_of(F.col("text")).alias("all")).where("size(all) > 0")
    cut = worded.select(
        "item_id", F.explode(F.expr(f"transform(sequence(1, greatest(1, size(all) - {size - 1})), i -> slice(all, i, {size}))")).alias("words")
    )
    return cut.groupBy("words").agg(F.array_sort(F.collect_set("item_id")).alias("items")).select(F.xxhash64("words").alias("window_id"), "words", "items")


def _blocks(table: DataFrame, key: str) -> list[DataFrame]:
    """The table in parts of about MOST_BROADCAST rows, each small enough to be sent to every task."""
    n = -(-table.count() // MOST_BROADCAST)
    if n <= 1:
        return [F.broadcast(table)]
    return [F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(n)) == i)) for i in range(n)]


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: doc_id, text_key, start (word number from 0), length and items."""
    places = docs.select("doc_id", text_key().alias("text_key"), words_of(F.col("text")).alias("words")).select(
        "doc_id", "text_key", "words", F.posexplode("words").alias("at", "word")
    ).withColumn("shingle", _shingle("words", "at"))

    # A window shorter than a shingle is looked up by its first word alone, below.
    long = windows.where(F.size("words") >= SHINGLE)
    offered = long.select("window_id", F.posexplode(F.expr(f"slice(words, 1, size(words) - {SHINGLE - 1})")).alias("offset", "word"), "words").select(
        "window_id", "offset", _shingle("words", "offset").alias("shingle")
    )
    offered = saved(offered, "benchmark-shingles")
    counts = reduce(
        DataFrame.unionByName, [places.select("shingle").join(part, "shingle", "left_semi") for part in _blocks(offered.select("shingle").distinct(), "shingle")]
    ).groupBy("shingle").count()
    rarest = (
        offered.join(counts, "shingle")  # a shingle that no document holds rules its window out
        .groupBy("window_id")
        .agg(F.count("*").alias("found"), F.min_by(F.struct("shingle", "offset"), F.struct("count", "offset")).alias("prefix"))
    )
    prefix = saved(
        long.join(rarest, "window_id").where(F.col("found") == F.size("words") - (SHINGLE - 1)).select("prefix.*", F.col("words").alias("window"), "items"),
        "benchmark-prefixes",
    )
    short = saved(
        windows.where(F.size("words") < SHINGLE).select(F.col("words")[0].alias("word"), F.lit(0).alias("offset"), F.col("words").alias("window"), "items"),
        "benchmark-short",
    )
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
    same = F.expr("slice(words, at - offset + 1, size(window)) = window")
    parts = [places.join(part, "shingle") for part in _blocks(prefix, "shingle")]
    if not short.isEmpty():
        parts += [places.drop("shingle").join(part, "word") for part in _blocks(short, "word")]
    found = [p.where(fits).where(same).select("doc_id", "text_key", start.alias("start"), F.size("window").alias("length"), "items") for p in parts]
    return reduce(DataFrame.unionByName, found)


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document occurs in benchmark items, by windows of `window` consecutive words.

    `docs` has doc_id and text, `items` item_id and text. Returns a row per document: doc_id, text_key, n_words, n_hit (words
    inside any occurrence of a window) and items (sorted ids of the items with a window there). Null texts have no words, items
    without id count as hits but are not listed, and repeated rows each get their result.
    """
    found = find_windows(docs, saved(benchmark_windows(items, window), "benchmark-windows"))
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda done, s: F.struct(
            (done["hit"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], done["upto"]))).alias("hit"),
            F.greatest(done["upto"], s["stop"]).alias("upto"),
        ),
        lambda done: done["hit"].cast("long"),
    )
    hits = (
        found.groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), covered.alias("n_hit"), "items")
    )
    counted = docs.select(
        "doc_id", text_key().alias("text_key"), F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN_ANY_CASE), "")).cast("long").alias("n_words")
    )
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of `docs` that hold no window of `window` consecutive words of any item."""
    hits = find_windows(docs, saved(benchmark_windows(items, window), "benchmark-windows"))
    bad = saved(hits.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k")).distinct(), "contaminated")
    keyed = docs.withColumn("__text", text_key())
    return keyed.join(bad, keyed["doc_id"].eqNullSafe(F.col("d")) & (F.col("__text") == F.col("k")), "left_anti").select(*docs.columns)
