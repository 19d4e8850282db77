"""Packing documents into training sequences with a grouping genetic algorithm.

A plan is a list of sequences (groups), each a list of pieces. Two plans are crossed by putting the
best-filled sequences of one whole into the other, dropping the sequences there that hold any
of the same pieces, and placing the pieces so displaced by best fit. Islands evolve plans for
the same pieces in separate tasks, and pass their best plan to one another between epochs.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.storage import saved
from lakeload.llm.tokens import WordTokenizer

CAPACITY = 4096
END_OF_TEXT = 1
GROUP = 4096
ISLANDS = 2
EPOCHS = 2
REOPENED = 8
#: A group holds tokens for so many sequences at least, so that those opened again are a small part of it.
LEAST_SEQUENCES = 4 * REOPENED

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each text's token ids, ended by id 1, into pieces of at most `capacity`.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids_crc32, the
    checksum of the ids as little-endian 32-bit numbers. A null or empty text is the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.ids(batch.column("text")), strict=True):
                ids = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


Plan = list[list[int]]


def best_fit(lengths: list[int], plan: Plan, loose: list[int], capacity: int) -> Plan:
    """Put the `loose` pieces, longest first, where they leave the least room; open sequences as needed."""
    room = sorted((capacity - sum(lengths[i] for i in group), k) for k, group in enumerate(plan))
    for i in sorted(loose, key=lengths.__getitem__, reverse=True):
        at = bisect_left(room, (lengths[i], -1))
        if at == len(room):
            left, k = capacity, len(plan)
            plan.append([])
        else:
            left, k = room.pop(at)
        plan[k].append(i)
        if left > lengths[i]:
            insort(room, (left - lengths[i], k))
    return plan


def cross(lengths: list[int], mother: Plan, father: Plan, share: float, capacity: int) -> Plan:
    """The mother's plan with the father's best-filled sequences put in whole."""
    fill = [sum(lengths[i] for i in group) for group in father]
    order = sorted(range(len(father)), key=fill.__getitem__, reverse=True)
    given = [list(father[k]) for k in order[: max(1, int(share * len(order)))]]
    taken = {i for group in given for i in group}
    kept = [list(group) for group in mother if taken.isdisjoint(group)]
    placed = taken.union(*kept)
    return best_fit(lengths, given + kept, [i for i in range(len(lengths)) if i not in placed], capacity)


def evolve(lengths: list[int], elites: list[Plan], seed: int, capacity: int, size: int = 4, births: int = 24) -> Plan:
    """Evolve plans from the `elites` and fresh ones, until one has the least possible number of sequences."""
    random = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)

    def cost(plan: Plan) -> tuple[int, int]:
        return len(plan), -sum(sum(lengths[i] for i in group) ** 2 for group in plan)

    everyone = list(range(len(lengths)))
    plans = [*elites, best_fit(lengths, [], everyone, capacity)]
    if min(map(len, plans)) > least:
        while len(plans) < size:
            early = random.choice(everyone, max(1, len(everyone) // 8), replace=False).tolist()
            start = best_fit(lengths, [], early, capacity)
            plans.append(best_fit(lengths, start, sorted(set(everyone) - set(early)), capacity))
        for _ in range(births):
            plans.sort(key=cost)
            if len(plans[0]) <= least:
                break
            a, b = random.choice(len(plans), 2, replace=False)
            plans[-1] = cross(lengths, plans[a], plans[b], random.uniform(0.2, 0.8), capacity)
    return min(plans, key=cost)


def _groups(plan: list[int]) -> Plan:
    out: Plan = [[] for _ in range(max(plan, default=-1) + 1)]
    for i, k in enumerate(plan):
        out[k].append(i)
    return out


def _evolved(groups: DataFrame, capacity: int) -> DataFrame:
    """Add to each group of pieces the best plan: the sequence number of each piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                best = evolve(row["lengths"], [_groups(p) for p in row["elites"]], row["group"] * ISLANDS + row["island"], capacity)
                plan = [0] * len(row["lengths"])
                for k, group in enumerate(best):
                    for i in group:
                        plan[i] = k
                found.append(plan)
            yield pa.RecordBatch.from_arrays(
                [batch.column("group"), pa.array(found, pa.list_(pa.int32()))], names=["group", "plan"]
            )

    plans = groups.select("group", F.expr("transform(pieces, p -> int(p.length))").alias("lengths")).withColumn(
        "elites", F.expr("array()").cast("array<array<int>>")
    )
    for _ in range(EPOCHS):
        islands = plans.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).repartition("group", "island")
        found = islands.mapInArrow(run, "group long, plan array<int>")
        best = found.groupBy("group").agg(F.array_sort(F.collect_set("plan"), lambda a, b: F.array_max(a) - F.array_max(b)).alias("elites"))
        plans = saved(plans.drop("elites").join(best, "group"), "plans")
    return groups.join(plans.select("group", F.col("elites")[0].alias("plan")), "group")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to `pieces` (column length, at most `capacity`).

    Pieces are dealt at random into groups of about GROUP, or more if they are so short that these would not fill
    LEAST_SEQUENCES; each is packed on its own. The least-filled
    sequences of every group are then opened again and their pieces packed together in fewer
    groups, and so on until one group is left: so it costs no more sequences than
    packing all pieces at once, though no task ever sees them all. Each turn leaves a quarter of the tokens at most.
    """
    names = pieces.columns
    left, done, turn = pieces, None, 0
    while True:
        count, tokens = left.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        n = max(1, min(-(-count // GROUP), tokens // (LEAST_SEQUENCES * capacity)))
        dealt = left.withColumn("__group", F.floor(F.rand(turn) * n)) if n > 1 else left.withColumn("__group", F.lit(0).cast("long"))
        groups = dealt.groupBy(F.col("__group").alias("group")).agg(F.collect_list(F.struct(*names)).alias("pieces"))
        packed = _evolved(saved(groups, "groups"), capacity)
        rows = packed.select("group", F.explode(F.arrays_zip("pieces", "plan")).alias("r")).select(
            "group", F.col("r.plan").alias("plan"), "r.pieces.*"
        )
        sequences = rows.groupBy("group", "plan").agg(
            F.sum("length").alias("fill"), F.collect_list(F.struct(*names)).alias("pieces")
        )
        sequences = saved(sequences.withColumn("turn", F.lit(turn)), "sequences")
        if n == 1:
            done = sequences if done is None else done.unionByName(sequences)
            break
        ranked = sequences.select("group", "plan", "fill").groupBy("group").agg(
            F.slice(F.array_sort(F.collect_list(F.struct("fill", "plan"))), 1, REOPENED).alias("open")
        ).select("group", F.explode("open.plan").alias("plan"))
        closed = sequences.join(ranked, ["group", "plan"], "left_anti")
        done = closed if done is None else done.unionByName(closed)
        left = saved(sequences.join(ranked, ["group", "plan"], "left_semi").select(F.inline("pieces")), "reopened")
        turn += 1
    number = F.col("turn").cast("long") * (1 << 56) + F.col("group") * (1 << 24) + F.col("plan")
    offsets = F.expr(
        "transform(pieces, (p, i) -> struct(p, aggregate(slice(pieces, 1, i), 0L, (a, q) -> a + q.length) as offset))"
    )
    placed = done.select(number.alias("sequence_id"), F.explode(offsets).alias("r"))
    return placed.select("r.p.*", "sequence_id", "r.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents into as few sequences of at most `capacity` token ids as it can.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. Only documents
    longer than a sequence are cut. Null texts count as empty and repeated rows as documents of their own.
    No documents, no rows.
    """
    return pack(saved(token_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)
