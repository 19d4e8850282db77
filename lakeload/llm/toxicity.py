"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the bag of its byte n-grams, those at its edges marked as such. The n-grams' embeddings
are averaged and go into a two-class softmax; both are trained together, in numpy. A misspelt or
inflected insult shares most n-grams with known ones and so scores alike. One insult makes
a long text toxic, so a text scores as its most toxic word, on a scale fitted on
the labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from lakeload.llm import textbytes as tb
from lakeload.llm.mapping import with_computed
from lakeload.llm.samples import drawn_texts

GRAMS = (4, 5, 6)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 8
DECAY = 1.0


def _separators() -> np.ndarray:
    """ASCII bytes that are not letters end a word."""
    table = np.ones(256, bool)
    table[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
    return table


SEPARATORS = _separators()
VALUES = tb.byte_values(fold_case=True)
VALUES[SEPARATORS] = VALUES[0]


def _fold(block: tb.Block) -> tb.Block:
    """Lower the capitals of Latin-1's second half (C3 80 - C3 9E); ASCII ones share hash values."""
    data = block.data.copy()
    upper = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    data[1:][upper] += 0x20
    return tb.Block(block.first_row, data, block.offsets)


def _words(block: tb.Block) -> tuple[tb.Block, tb.Words]:
    """The words of a block whose texts stand between separators, so that every word has two edges."""
    n = block.rows
    data = np.zeros(len(block.data) + n + 1, np.uint8)
    for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:], strict=True), 1):
        data[a + i : b + i] = block.data[a:b]
    spaced = _fold(tb.Block(block.first_row, data, block.offsets + np.arange(n + 1)))
    return spaced, tb.find_words(spaced, SEPARATORS)


def _buckets(block: tb.Block) -> dict[int, np.ndarray]:
    """For each length in GRAMS, the bucket of the n-gram that starts at each byte."""
    values = VALUES[block.data]
    h, out = np.zeros(len(values) + 1, np.uint64), {}
    for n in range(1, GRAMS[-1] + 1):
        h = h[: max(len(values) - n + 1, 0)]
        h *= np.uint64(0x9E3779B97F4A7C15)
        h += values[n - 1 :]
        if n in GRAMS:
            out[n] = ((h * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    return out


def _whole(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """`margin` holds each n-gram's embedding times the difference of the softmax's two rows."""

    margin: np.ndarray
    slope: float
    intercept: float

    def word_margins(self, block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
        """The margin of each word and the rows' first words."""
        spaced, words = _words(block)
        if not len(words.start):
            return np.zeros(0), words.first
        hashes = tb.word_hashes(spaced, words, VALUES)
        total, size = self.margin[_whole(hashes)].astype(np.float64), np.ones(len(hashes))
        for n, bucket in _buckets(spaced).items():
            sums = np.concatenate([[0.0], np.cumsum(self.margin.take(bucket), dtype=np.float64)])
            count = np.maximum(words.stop - words.start + 3 - n, 0)
            begin = np.minimum(words.start - 1, len(sums) - 1)
            total += sums[begin + count] - sums[begin]
            size += count
        return total / size, words.first

    def highest(self, texts: pa.Array) -> np.ndarray:
        """Each text's most toxic word; minus infinity for a text without words."""
        out = np.full(len(texts), -np.inf)
        for block in tb.blocks(texts, 1 << 17):
            margins, first = self.word_margins(block)
            full = np.flatnonzero(np.diff(first))
            if len(full):
                out[block.first_row + full] = np.maximum.reduceat(margins, first[full])
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is toxic: for a text without words, 0 or, if the model knows one class only, that class's."""
        margins = self.slope * self.highest(texts) if self.slope else np.zeros(len(texts))
        return 1 / (1 + np.exp(np.clip(-(margins + self.intercept), -50, 700)))


@dataclass
class _Vocabulary:
    """Distinct words as bags of buckets (bag `i` ends where bag `i + 1` begins), and who holds them."""

    grams: np.ndarray
    first: np.ndarray
    size: np.ndarray
    word: np.ndarray
    text: np.ndarray


def _vocabulary(texts: pa.Array) -> _Vocabulary:
    """All words of the texts, rare ones too, and the (word, text) pairs they form."""
    keys, rows = [], []
    for block in tb.blocks(texts):
        spaced, words = _words(block)
        row = np.repeat(np.arange(block.rows), np.diff(words.first)) + block.first_row
        h = tb.word_hashes(spaced, words, VALUES)
        order = np.lexsort((h, row))
        h, row = h[order], row[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
        keys.append(h[new])
        rows.append(row[new])
    distinct, word = np.unique(np.concatenate(keys), return_inverse=True)
    bags: list[np.ndarray] = [np.zeros(0, np.int64)] * len(distinct)
    missing = np.ones(len(distinct), bool)
    for block in tb.blocks(texts):
        spaced, words = _words(block)
        hashes = tb.word_hashes(spaced, words, VALUES)
        at, new = np.unique(np.searchsorted(distinct, hashes), return_index=True)
        new, at = new[missing[at]], at[missing[at]]
        missing[at] = False
        buckets = _buckets(spaced)
        for i, k in zip(at, new, strict=True):
            a, b = words.start[k] - 1, words.stop[k] + 1
            bags[i] = np.concatenate([_whole(hashes[k : k + 1]), *(buckets[n][a : max(a, b - n + 1)] for n in GRAMS)])
    size = np.array([len(b) for b in bags])
    return _Vocabulary(np.concatenate(bags), np.cumsum(size) - size, size, word, np.concatenate(rows))


def train(texts: pa.Array, toxic: np.ndarray, passes: int = 60, rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Fit on labelled texts.

    A toxic text says only that some word in it is toxic. So each text's label is dealt out over its
    words: to all at first, then to those
    that the model finds about as toxic as the text's most toxic one. A quarter
    of the texts is kept from this and sets the scale from margins to probabilities.
    Without texts of both classes every score is the known share.
    """
    toxic = np.asarray(toxic, np.float64)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 30.0 if share else -30.0)
    random = np.random.default_rng(seed)
    order = random.permutation(len(toxic))
    order = np.concatenate([order[toxic[order] > 0], order[toxic[order] == 0]])  # both parts hold both classes
    scaled = order[1::4] if toxic.sum() > 40 else order
    learnt = np.setdiff1d(order, scaled) if toxic.sum() > 40 else order
    vocabulary = _vocabulary(texts.take(pa.array(learnt)))
    label = toxic[learnt][vocabulary.text]
    n_words, first, size = len(vocabulary.size), vocabulary.first, vocabulary.size
    used, grams = np.unique(vocabulary.grams, return_inverse=True)
    embed = random.normal(0, 0.1, (DIMENSIONS, len(used))).astype(np.float32)
    linear = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    slots = [np.zeros_like(embed), np.zeros_like(embed), np.zeros_like(linear), np.zeros_like(linear)]
    part = label
    for step in range(1, passes + 1):
        mean = np.stack([np.add.reduceat(e[grams], first) / size for e in embed])
        logits = linear.T @ mean
        if step > 10 and step % 5 == 1:
            found = 1 / (1 + np.exp(np.clip(logits[0] - logits[1], -50, 50)))[vocabulary.word]
            begin = np.flatnonzero(np.diff(vocabulary.text, prepend=-1))
            most = np.maximum.reduceat(found, begin)
            part = label * (found / np.repeat(most, np.diff(begin, append=len(found)))) ** 2
        bad = np.bincount(vocabulary.word, part, n_words)
        good = np.bincount(vocabulary.word, 1 - part, n_words)
        weight = np.stack([good, bad * (0.1 * good.sum() / bad.sum())])
        p = np.exp(logits - logits.max(0))
        p /= p.sum(0)
        error = p * weight.sum(0) - weight
        back = (linear @ error) / size
        gradients = [np.stack([np.bincount(grams, np.repeat(b, size), len(used)) for b in back]) + DECAY * embed, mean @ error.T]
        for k, (values, gradient) in enumerate(zip((embed, linear), gradients, strict=True)):
            slots[2 * k] = 0.9 * slots[2 * k] + 0.1 * gradient
            slots[2 * k + 1] = 0.99 * slots[2 * k + 1] + 0.01 * gradient**2
            ahead, spread = slots[2 * k] / (1 - 0.9**step), np.sqrt(slots[2 * k + 1] / (1 - 0.99**step))
            values -= (rate * ahead / (spread + 1e-3)).astype(np.float32)
    margin = np.zeros(BUCKETS, np.float32)
    margin[used] = (linear[:, 1] - linear[:, 0]) @ embed
    model = ToxicityModel(margin, 1.0, 0.0)
    model.slope, model.intercept = _scale(model.highest(texts.take(pa.array(scaled))), toxic[scaled])
    return model


def _scale(highest: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn a text's highest margin into a probability."""
    full = np.isfinite(highest)
    x, y = highest[full], toxic[full]
    mean, spread = x.mean(), x.std() + 1e-9
    a = np.stack([(x - mean) / spread, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(w @ a)))
        w += np.linalg.solve((a * (p * (1 - p) + 1e-6)) @ a.T + 1e-2 * np.eye(2), a @ (y - p) - 1e-2 * w)
    return float(w[0] / spread), float(w[1] - w[0] * mean / spread)


def fit_toxicity(docs: DataFrame, labels: DataFrame | None = None, max_texts: int = 4000) -> ToxicityModel:
    """Train on at most `max_texts` labelled texts, drawn by the texts' hashes.

    `docs` has the columns text and toxic, or doc_id and text with toxic in `labels` (doc_id, toxic). The bound holds for
    the training sample alone, which the driver reads. Rows without text or label are left out.
    """
    rows = drawn_texts(docs, docs if labels is None else labels, "toxic", max_texts, None if labels is None else "doc_id")
    texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return train(texts, np.array(rows["toxic"].to_pylist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add score, the probability that each whole text is toxic, and predicted (1 from 0.5 on).

    A text that is null or has no word scores as low as the model goes. Every row stays, with the
    columns `keep` (all by default); columns named score or predicted are replaced.
    """
    fields = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]

    def compute(batch: pa.RecordBatch, texts: pa.Array) -> list[pa.Array]:
        score = model.score(texts)
        return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

    return with_computed(docs, fields, compute, keep=keep)
