"""Word use of sources, vector codes and the n-gram join against brute-force versions, on rows made up here."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from lakeload.llm.divergence import source_divergence
from lakeload.llm.ngram_join import similar_documents
from lakeload.llm.overlap import joining_links
from lakeload.llm.vector_codes import compress_vectors, nearest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_divergence(rows, least=3, most=200):
    """The whole result from dictionaries of counts."""
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        own = {s: c for (of, s), c in counts.items() if of == lang}
        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for source, share in p.items():
            pairs = [(sum((share[t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in p if o != source]
            terms = [((share[t] - q[t]) ** 2 // q[t], t) for t in kept if own[source][t] and share[t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, most)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit]
                out |= {(lang, source, part, item, value, n + 1) for n, (value, item) in enumerate(ranked)}
    return out


def test_source_divergence(spark):
    random = np.random.default_rng(5)
    spelled = ["Über,", "über", "well-known", "WELL", "x1y", "(known)", "ünï", "İstanbul", "123", "a", "A!", "日本", "日本、"]
    rows = [(" ".join(random.choice(spelled, 12)), "de", f"s{i % 3}") for i in range(30)]
    rows += [(None, "de", "silent"), ("", None, None), ("12 34", "fr", "a"), ("once", "fr", "b"), ("word " * 3000, "en", "only"), *rows[:2]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, term int, `a.b` int")
    got = [tuple(r) for r in source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_divergence(rows)
    assert source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_nearest_entry_with_ties(seed):
    random = np.random.default_rng(seed)
    rows, entries = random.integers(-4, 5, (200, 4)), random.integers(-4, 5, (9, 4))
    distance = np.square(rows[:, None] - entries).sum(2)
    index, best = nearest(rows, entries)
    assert (index == distance.argmin(1)).all() and (best == distance.min(1)).all()


def test_vector_codes(spark):
    random = np.random.default_rng(8)
    rows = [(i, random.normal(0, 0.3, 16).astype("f4").tolist(), i % 3 or None) for i in range(80)]
    bad = [(100, None, 1), (101, [None] * 16, 1), (102, [math.nan] * 16, 1), (103, [math.inf] * 16, 1), (104, [0.5] * 8, 1), (105, [1e30] * 16, 1)]
    vectors = spark.createDataFrame([*rows, rows[-1], *bad], "vec_id long, embedding array<float>, codes int")
    coded, books = compress_vectors(vectors, keep=["vec_id", "codes"])
    parts = np.floor(np.array([v for _, v, _ in [*rows, rows[-1]]], float) * 4096).astype(int).reshape(-1, 8, 2)
    want = parts[:16].swapaxes(0, 1).copy()
    for turn in range(7):
        distance = np.square(parts[:, :, None] - want[None]).sum(3)
        chosen = distance.argmin(2)
        for p, e in np.ndindex(8, 16) if turn < 6 else ():
            if (chosen[:, p] == e).any():
                want[p, e] = parts[chosen[:, p] == e, p].sum(0) // (chosen[:, p] == e).sum()
    assert (books == want).all()
    got = sorted((r.vec_id, r.codes, r.error) for r in coded.collect())
    assert got == [(min(i, 79), chosen[i].tolist(), distance[i].min(1).sum()) for i in range(81)]
    assert compress_vectors(vectors.limit(0))[0].count() == 0


def groups(n: int, links) -> list[int]:
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.mark.parametrize("seed", range(8))
def test_links_join_what_all_similar_pairs_join(seed):
    random = np.random.default_rng(seed)
    sets = []
    for _ in range(5):
        base = random.choice(50, random.integers(1, 40), replace=False)
        sets += [np.unique(np.concatenate([base[random.integers(0, 3) :], random.integers(0, 90, 2)])) for _ in range(4)]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    similar = [(i, j) for i, j in combinations(range(20), 2) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    assert groups(20, joining_links(np.concatenate(sets), bounds, np.diff(bounds), 80)) == groups(20, similar)


def test_similar_documents(spark):
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in random.integers(0, 500, 90)]
    chain = [[*base[: 90 - 4 * i], *(f"new{j}" for j in range(4 * i))] for i in range(6)]
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [" ".join(c) for c in chain] + [" ".join(base).upper(), None, "", " \t ", "two words", "Two Words", "É é", "é é"]
    texts += [passage + " " + " ".join(f"{n}x{i}" for i in range(20)) for n in range(4)] + ["long " * 20_000]
    rows = [(50 - i, t, "note") for i, t in enumerate(texts)] + [(50, texts[0], "note")]
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i, j in combinations(range(len(rows)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    group = groups(len(rows), links)
    low = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    docs = spark.createDataFrame(rows, "doc_id long, text string, `set_id` string")
    got = sorted(tuple(r) for r in similar_documents(docs).collect())
    assert got == sorted((rows[i][0], len(sets[i]), low[group[i]]) for i in range(len(rows)))
    assert similar_documents(docs.limit(0)).count() == 0
