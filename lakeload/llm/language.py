"""Language identification with a convolutional network over bytes.

Texts are cut into windows of a fixed length. Filters of several widths run over each window's
bytes, each filter's highest value in the window is kept, and a softmax over those values gives the
languages. A text's languages are the mean over all of its windows, so no part of it is left out.
The network is trained in numpy on labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from lakeload.llm import textbytes as tb
from lakeload.llm.mapping import with_computed
from lakeload.llm.samples import drawn_texts

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"


def windows(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """The block's texts cut into rows of WINDOW bytes, the last padded with blanks, and the texts' first rows."""
    size = np.diff(block.offsets)
    first = np.concatenate([[0], np.cumsum(-(-size // WINDOW))])
    out = np.full(first[-1] * WINDOW, 32, np.uint8)
    for a, b, at in zip(block.offsets[:-1], block.offsets[1:], first[:-1] * WINDOW, strict=True):
        out[at : at + b - a] = block.data[a:b]
    return out.reshape(-1, WINDOW), first


@dataclass
class LanguageModel:
    """`filters[k][j, byte]` is what a byte at place j adds to each filter of the k-th width."""

    languages: list[str]
    filters: list[np.ndarray]
    linear: np.ndarray
    bias: np.ndarray

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest value in each window and where it is."""
        values, places = [], []
        for table in self.filters:
            wide = WINDOW - len(table) + 1
            total = table[0][rows[:, :wide]]
            for j in range(1, len(table)):
                total += table[j][rows[:, j : j + wide]]
            at = total.argmax(1)
            places.append(at)
            values.append(np.take_along_axis(total, at[:, None], 1)[:, 0])
        return np.concatenate(values, 1), np.concatenate(places, 1)

    def pair_tables(self) -> list[list[np.ndarray]]:
        """What two neighbouring bytes add to the filters, so that a filter of width 4 takes two look-ups."""
        return [
            [(t[j][:, None] + t[j + 1][None]).reshape(65536, FILTERS) if j + 1 < len(t) else t[j] for j in range(0, len(t), 2)]
            for t in self.filters
        ]

    def highest(self, rows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """As `pooled`, without the places."""
        pairs = rows[:, :-1].astype(np.intp) * 256 + rows[:, 1:]
        values = []
        for parts, filters in zip(tables, self.filters, strict=True):
            wide = WINDOW - len(filters) + 1
            total = parts[0].take(pairs[:, :wide], 0)
            for j, part in enumerate(parts[1:], 1):
                total += part.take((pairs if len(part) == 65536 else rows)[:, 2 * j : 2 * j + wide], 0)
            while total.shape[1] > 1:  # halves are compared in long runs, which numpy does fastest
                half = (total.shape[1] + 1) // 2
                total = np.maximum(total[:, :half], total[:, -half:])
            values.append(total[:, 0])
        return np.concatenate(values, 1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index and probability of each text's likeliest language; -1 and 0 for an empty text."""
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if not self.languages:
            return best, score
        tables = self.pair_tables()
        for block in tb.blocks(texts):
            rows, first = windows(block)
            if not len(rows):
                continue
            chance = np.concatenate([self._softmax(self.highest(rows[i : i + 64], tables)) for i in range(0, len(rows), 64)])
            full = np.flatnonzero(np.diff(first))
            mean = np.add.reduceat(chance, first[full]) / np.diff(first)[full, None]
            best[block.first_row + full] = mean.argmax(1)
            score[block.first_row + full] = np.minimum(mean.max(1), 1)
        return best, score

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.linear + self.bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)


def train(texts: pa.Array, languages: list[str], steps: int = 400, batch: int = 128, rate: float = 0.01, seed: int = 3) -> LanguageModel:
    """Fit the network on windows drawn evenly from the languages' labelled texts."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    parts, owner = [], []
    for block in tb.blocks(texts):
        rows, first = windows(block)
        parts.append(rows)
        owner.append(np.repeat(label[block.first_row : block.first_row + block.rows], np.diff(first)))
    rows, owner = np.concatenate(parts), np.concatenate(owner)
    random = np.random.default_rng(seed)
    model = LanguageModel(
        names,
        [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    by_language = [np.flatnonzero(owner == k) for k in range(len(names))]
    by_language = [x for x in by_language if len(x)]
    weights = [*model.filters, model.linear, model.bias]
    slots = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        pick = np.concatenate([random.choice(x, batch // len(by_language) + 1) for x in by_language])
        x, y = rows[pick], owner[pick]
        pooled, places = model.pooled(x)
        error = model._softmax(pooled)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ model.linear.T) * (pooled > 0)
        gradients = []
        for k, table in enumerate(model.filters):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            gradient = np.zeros_like(table)
            for j in range(len(table)):
                byte = np.take_along_axis(x, places[:, own] + j, 1)
                np.add.at(gradient[j], (byte, np.arange(FILTERS)[None]), back[:, own])
            gradients.append(gradient)
        gradients += [np.maximum(pooled, 0).T @ error, error.sum(0)]
        for w, g, (ahead, spread) in zip(weights, gradients, slots, strict=True):
            ahead += 0.1 * (g - ahead)
            spread += 0.01 * (g * g - spread)
            w -= rate * (ahead / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return model


def fit_languages(labelled: DataFrame, max_texts: int = 2000) -> LanguageModel:
    """Train on at most `max_texts` rows of `labelled` (columns text, lang), drawn by the texts' hashes.

    The bound holds for the training sample alone, which the driver reads. Rows without text or
    language are left out. Without any row the model knows no language and answers `und`.
    """
    rows = drawn_texts(labelled.where(F.col("text").rlike(r"\p{L}")), labelled, "lang", max_texts)
    if not rows.num_rows:
        return LanguageModel([], [np.zeros((w, 256, FILTERS), np.float32) for w in WIDTHS], np.zeros((FILTERS * len(WIDTHS), 0)), np.zeros(0))
    return train(rows["text"].combine_chunks(), rows["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score, the likeliest language of each whole text and its probability.

    A text that is null or has no letter gets `und` and score 0. Every row stays, with the
    columns `keep` (all by default); columns named lang_pred or score are replaced.
    """
    kept = docs.columns if keep is None else keep
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    worded = docs.withColumn("__letters", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))

    def compute(batch: pa.RecordBatch, texts: pa.Array) -> list[pa.Array]:
        best, score = model.predict(texts)
        names = np.array([*model.languages, UNKNOWN], object)
        return [pa.array(names[best], pa.string()), pa.array(score)]

    return with_computed(worded, fields, compute, "__letters", kept)
