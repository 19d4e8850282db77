"""How the word use of each source differs from that of others in the same language.

Texts are counted by white-space chunks ("Hello," or "well-known"). Each distinct chunk of the whole table is split into terms
once, and its terms are joined back to the places of the chunk, by a 64-bit hash. Chunks whose terms cannot be common enough are
left out before that join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm import textbytes as tb
from lakeload.llm.storage import discard, saved

#: What a term is made of: ASCII letters and all characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCS = 3
ONE = 1_000_000_000
#: Rows of term counts that one task compares between sources, about.
SLICE_ROWS = 1 << 20
#: Blocks of documents, and rows of term places, that one task counts at a time, about.
BLOCKS_AT_ONCE, ROWS_AT_ONCE = 64, 1 << 18

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACE = tb.is_space()
_VALUES = tb.byte_values(fold_case=False)
_COUNTS = "lang string, source string, term string, documents long, occurrences long"


def chunk_places(docs: DataFrame) -> DataFrame:
    """Where each chunk stands, block by block: block, chunk, documents (that hold it) and places.

    Documents are numbered within a block, those of one lang and source in a row. `places` holds the number, in two bytes, of
    the document of every occurrence. Rows without a chunk tell the numbers of each lang and source: `documents` from the one in `places`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        for batch in batches:
            for part in (batch.slice(i, 1 << 16) for i in range(0, batch.num_rows, 1 << 16)):
                yield _block(number, part)
                number += 1

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), "text")
    return rows.mapInArrow(run, "block long, lang string, source string, chunk string, documents int, places binary")


def _block(number: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    codes, groups = _codes(pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"]))
    by_group = np.argsort(codes, kind="stable")
    number_of = np.empty(len(codes), np.int64)
    number_of[by_group] = np.arange(len(codes))
    first = np.searchsorted(codes[by_group], np.arange(len(groups)))
    hashes, rows, firsts, spelled = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
    for block in tb.blocks(batch.column("text")):
        words = tb.find_words(block, _SPACE)
        own = tb.word_hashes(block, words, _VALUES)
        hashes.append(own)
        rows.append(np.repeat(np.arange(block.rows) + block.first_row, np.diff(words.first)))
        distinct, at = np.unique(own, return_index=True)
        firsts.append(distinct)
        spelled.append(_cut(block.data, words.start[at], words.stop[at]))
    chunk, doc = np.concatenate(hashes), number_of[np.concatenate(rows)]
    order = np.lexsort((doc, chunk))
    chunk, doc = chunk[order], doc[order]
    new = _changes(chunk)
    held = np.add.reduceat(_changed(chunk, doc), new) if len(new) else new
    _, at = np.unique(np.concatenate(firsts), return_index=True)
    names = pa.concat_arrays(spelled).take(pa.array(at)) if spelled else pa.array([], pa.string())

    n, m = len(groups), len(new)
    places = _packed(np.concatenate([first, doc]), np.arange(n).tolist() + (n + new).tolist())
    blank = pa.nulls(m, pa.string())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(n + m, number)),
            pa.concat_arrays([groups.field("lang"), blank]),
            pa.concat_arrays([groups.field("source"), blank]),
            pa.concat_arrays([pa.nulls(n, pa.string()), names]),
            pa.array(np.concatenate([np.bincount(codes, minlength=n), held]).astype(np.int32)),
            places,
        ],
        names=["block", "lang", "source", "chunk", "documents", "places"],
    )


def _changes(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _changed(*columns: np.ndarray) -> np.ndarray:
    """1 for each row that differs from the one before it."""
    out = np.ones(len(columns[0]), np.int64)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], 0)
    return out


def _cut(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.StringArray:
    """The byte ranges of `data` as strings."""
    size = stop - start
    end = np.concatenate([[0], np.cumsum(size)])
    taken = data[np.arange(end[-1]) + np.repeat(start - end[:-1], size)]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(end.astype(np.int32)), pa.py_buffer(taken))


def _packed(docs: np.ndarray, begin: list[int]) -> pa.Array:
    """Runs of document numbers as binary values of two bytes each."""
    offsets = np.append(begin, len(docs)).astype(np.int32) * 2
    return pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(docs.astype("<u2"))])


def _codes(values: pa.StructArray) -> tuple[np.ndarray, pa.StructArray]:
    """A number for each row, equal for equal structs of strings, and the struct of each number."""
    code = np.zeros(len(values), np.int64)
    for field in values.flatten():
        coded = field.dictionary_encode()
        code = np.unique(code * max(1, len(coded.dictionary)) + coded.indices.to_numpy(), return_inverse=True)[1]
    _, at = np.unique(code, return_index=True)
    return code, values.take(pa.array(at))


def _slice_counts(rows: pa.Table, heads: pa.Table) -> pa.Table:
    """Documents and occurrences per lang, source and term. Rows: block, term, places; heads: block, lang, source, documents, places."""
    blocks = np.unique(heads["block"].to_numpy())
    places = rows["places"].combine_chunks()
    size = np.diff(np.frombuffer(places.buffers()[1], np.int32)[places.offset : places.offset + len(places) + 1]) // 2 if len(rows) else np.zeros(0, int)
    doc = np.frombuffer(b"".join(places.to_pylist()), "<u2") + np.repeat(np.searchsorted(blocks, rows["block"].to_numpy()) << 16, size)

    # Number the documents of all blocks anew, so that those of one lang and source follow each other.
    begin = np.frombuffer(b"".join(heads["places"].to_pylist()), "<u2") + (np.searchsorted(blocks, heads["block"].to_numpy()) << 16)
    code, groups = _codes(pa.StructArray.from_arrays([heads[c].combine_chunks() for c in ("lang", "source")], ["lang", "source"]))
    order = np.argsort(code, kind="stable")
    end = np.cumsum(heads["documents"].to_numpy()[order].astype(np.int64))
    start = np.empty(len(code), np.int64)
    start[order] = np.concatenate([[0], end[:-1]])
    by_place = np.argsort(begin)
    head = by_place[np.searchsorted(begin[by_place], doc, "right") - 1]
    number = start[head] + doc - begin[head]

    term = rows["term"].combine_chunks().dictionary_encode()
    key = np.sort(np.repeat(term.indices.to_numpy().astype(np.int64), size) * end[-1] + number)
    named, number = np.divmod(key, end[-1])
    group = code[order][np.searchsorted(end, number, "right")]
    new = np.flatnonzero(_changed(named, group)) if len(key) else np.zeros(0, np.int64)
    documents = np.add.reduceat(_changed(key), new) if len(new) else new
    at = groups.take(pa.array(group[new]))
    return pa.table(
        {
            "lang": at.field("lang"),
            "source": at.field("source"),
            "term": term.dictionary.take(pa.array(named[new])),
            "documents": pa.array(documents, pa.int64()),
            "occurrences": pa.array(np.diff(np.append(new, len(key))), pa.int64()),
        }
    )


def term_counts(docs: DataFrame, least_docs: int = LEAST_DOCS) -> tuple[DataFrame, DataFrame]:
    """The terms that stand in at least `least_docs` documents of a lang, by source, and all pairs of lang and source.

    `docs` has text, lang and source; null counts as ''. Each row is a document of its own. Only A-Z are lower-cased. Returns
    lang, source, term, documents and occurrences, for sources that have the term; and lang and source of every row.
    """
    places = saved(chunk_places(docs), "chunk_places")
    heads = saved(places.where("chunk is null").drop("chunk"), "chunk_heads")
    uses = places.where("chunk is not null").select("block", F.xxhash64("chunk").alias("chunk_id"), "places")
    chunks = places.where("chunk is not null").groupBy("chunk").agg(F.sum("documents").alias("documents"))
    terms = F.regexp_extract_all(F.translate("chunk", _UPPER, _UPPER.lower()), F.lit(TERM), F.lit(0))
    split = saved(chunks.select("chunk", "documents", terms.alias("terms")).where(F.size("terms") > 0), "chunks")
    common = split.select(F.explode(F.array_distinct("terms")).alias("term"), "documents").groupBy("term").agg(F.sum("documents").alias("most"))
    held = split.select(F.xxhash64("chunk").alias("chunk_id"), F.explode("terms").alias("term")).join(common.where(F.col("most") >= least_docs), "term")
    found = saved(uses.join(held.select("chunk_id", "term"), "chunk_id").select("block", "term", "places"), "term_places")
    discard(places)
    discard(split)

    # A task counts a slice of the terms over a number of blocks, so a term costs it a bounded number of rows.
    groups = max(1, -(-heads.select("block").distinct().count() // BLOCKS_AT_ONCE))
    slices = max(1, -(-found.count() // (groups * ROWS_AT_ONCE)))
    part = F.pmod(F.xxhash64("block"), F.lit(groups)).alias("part")
    sliced = found.select(part, F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"), "block", "term", "places")
    every = heads.select(part, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), *heads.columns)
    counted = sliced.groupBy("part", "slice").cogroup(every.groupBy("part", "slice")).applyInArrow(_slice_counts, _COUNTS)
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    counts = saved(counts, "term_counts")
    discard(found)
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("d")).where(F.col("d") >= least_docs).drop("d")
    return saved(counts.join(kept, ["lang", "term"]).select(*counts.columns), "kept_terms"), heads.select("lang", "source").distinct()


def _share(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a count in whole billionths, from 1 up."""
    count_, total_, terms_ = (F.coalesce(F.col(c), F.lit(0)).cast("decimal(19,0)") for c in (count, total, terms))
    return F.lit(1).cast("long") + F.call_function("div", (count_ + 1) * F.lit(ONE).cast("decimal(10,0)"), F.greatest(total_ + terms_, F.lit(1).cast("decimal(20,0)")))


def _pair_sums(rows: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of each source from each other, summed over the terms of a slice. Terms a source lacks have its share `least`."""
    names, least = sources["source"].combine_chunks(), sources["least"].to_numpy()
    total = np.zeros((len(names), len(names)), np.int64)
    if len(rows):
        place = {s: i for i, s in enumerate(names.to_pylist())}
        coded = rows["source"].combine_chunks().dictionary_encode()
        source = np.array([place[s] for s in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
        _, term = np.unique(rows["term"].combine_chunks().dictionary_encode().indices.to_numpy(), return_inverse=True)
        order = np.argsort(term, kind="stable")
        term, source, share = term[order], source[order], rows["share"].to_numpy()[order]
        step = max(1, SLICE_ROWS // len(names))
        for first in range(0, int(term[-1]) + 1, step):
            a, b = np.searchsorted(term, [first, first + step])
            p = np.tile(least, (int(term[b - 1]) - first + 1, 1))
            p[term[a:b] - first, source[a:b]] = share[a:b]
            for k in range(len(names)):
                q = p[:, k : k + 1]
                total[:, k] += (np.square(p - q) // q).sum(0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([sources["lang"][0].as_py()] * len(one), pa.string()) if len(names) else pa.array([], pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": pa.array(total[one, other])})


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, most_terms: int = 200) -> DataFrame:
    """How far each source of a language is from the others, and the terms it uses more than its language does.

    Shares are smoothed by one occurrence and counted in whole billionths; divergence of p from q is
    floor((p - q)**2 / q). Returns lang, source, part, item, value and rank (from 1). Part `pair`: the item is every other source of
    the language, and the value is summed over all its kept terms (see `term_counts`). Part `term`: the `most_terms` terms that stand out
    most against the language as a whole. Equal values are ordered by item. A source whose texts hold no
    terms has pairs only; a language without kept terms has pairs of value 0.
    """
    counts, found = term_counts(docs, least_docs)
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("occurrences").alias("lang_total"))
    own = counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = saved(
        found.join(own, ["lang", "source"], "left").join(langs, "lang", "left").withColumn("none", F.lit(0))
        .withColumn("least", _share("none", "total", "terms")).drop("none"),
        "source_groups",
    )
    in_lang = counts.groupBy("lang", "term").agg(F.sum("occurrences").alias("lang_count"))
    shares = (
        counts.join(groups, ["lang", "source"]).join(in_lang, ["lang", "term"])
        .select("lang", "source", "term", _share("occurrences", "total", "terms").alias("share"), _share("lang_count", "lang_total", "terms").alias("q"))
    )
    shares = saved(shares, "shares")

    gap = F.col("share") - F.col("q")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("share > q").select("lang", "source", F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("q")).alias("value"))
    top = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)

    slices = max(1, -(-shares.count() // SLICE_ROWS))
    sliced = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"))
    every = groups.select("lang", "source", "least", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"))
    sums = sliced.groupBy("lang", "slice").cogroup(every.groupBy("lang", "slice")).applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))
    out = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*out).unionByName(top.withColumn("part", F.lit("term")).select(*out))
