"""Find credentials in texts by their form and by their entropy.

Three patterns find assignments, access keys and long hexadecimal strings. A fourth search takes every long
string without blanks and slides a window over it: where the characters of one class are spread
as evenly as in random strings, the string counts as a secret. Strings that match
an allow-list are let go by that search.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lakeload.llm import textbytes as tb
from lakeload.llm.mapping import with_computed

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")

#: Strings that look random but are no secrets: UUIDs, digests named as such, version and license identifiers, links.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(sha(1|256|384|512)|md5)[-_=].*",
    r".*(EXAMPLE|example|placeholder|PLACEHOLDER|xxxxxx|XXXXXX).*",
    r"[A-Za-z_/=+-]*",
)


@dataclass(frozen=True)
class CharacterClass:
    """Runs of one kind of random characters, and the bits a window of them needs a character."""

    name: str
    runs: str
    bits: float


CLASSES = (
    # Digits alone are a number.
    CharacterClass("hexadecimal", r"(?=[0-9]*[a-f])[0-9a-f]+|(?=[0-9]*[A-F])[0-9A-F]+", 3.0),
    # Digits in two places at least, as a word with a year or number in it is as varied as a short key.
    CharacterClass(
        "letters of one case and digits", r"(?=[a-z0-9]*[0-9][a-z]+[0-9])[a-z0-9]+|(?=[A-Z0-9]*[0-9][A-Z]+[0-9])[A-Z0-9]+", 3.5
    ),
    # Small letters, capitals and digits, mixed within a word: paths and hyphenated titles are as varied, but keep them apart.
    CharacterClass("base64", r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])(?=.*(?:[a-z][A-Z]|[0-9][A-Za-z]))[A-Za-z0-9+/_=-]+", 3.9),
)


def _runs(block: tb.Block, characters: bytes, least: int) -> Iterator[tuple[int, int]]:
    other = np.ones(256, bool)
    other[list(characters)] = False
    words = tb.find_words(block, other)
    long = np.flatnonzero(words.stop - words.start >= least)
    return zip(words.start[long].tolist(), words.stop[long].tolist(), strict=True)


def random_part(text: str, bits: float, window: int) -> tuple[int, int] | None:
    """From the first to the last window of `text` whose characters have at least `bits` of Shannon entropy.

    One character enters and one leaves at each step, so only two counts change.
    """
    if len(text) < window:
        return None
    weight = [0.0, *(c * math.log2(c) for c in range(1, window + 2))]
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += weight[c + 1] - weight[c]
        if i >= window:
            c = counts[text[i - window]]
            counts[text[i - window]] = c - 1
            total += weight[c - 1] - weight[c]
        if i >= window - 1 and math.log2(window) - total / window >= bits - 1e-9:
            first, last = i - window + 1 if first is None else first, i + 1
    return None if first is None else (first, last)


class SecretScanner:
    """Spans of secrets in a batch of texts."""

    def __init__(self, allowed: Sequence[str] = ALLOWED, window: int = 20) -> None:
        self._allowed = re.compile("|".join(f"(?:{p})" for p in allowed)) if allowed else None
        self._classes = [(re.compile(c.runs), c.bits) for c in CLASSES]
        self._window = window

    def _random(self, text: str) -> list[tuple[int, int]]:
        """The random parts of a string: each class is looked for in its own runs, so a name before a key hides nothing."""
        if self._allowed and self._allowed.fullmatch(text):
            return []
        parts: list[tuple[int, int]] = []
        for characters, bits in self._classes:
            for run in characters.finditer(text):
                if part := random_part(run.group(), bits, self._window):
                    parts.append((run.start() + part[0], run.start() + part[1]))
        merged: list[tuple[int, int]] = []
        for a, b in sorted(parts):
            if merged and a <= merged[-1][1]:
                a, b = merged[-1][0], max(b, merged.pop()[1])
            merged.append((a, b))
        return merged

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """For each text its spans (kind, start, end), by start and then by kind; code points, end exclusive."""
        out: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for block in tb.blocks(texts):
            found: list[tuple[int, int, int]] = []
            for a, b in _runs(block, b"0123456789abcdef", 24):
                found.append((a, 2, b))
            for a, b in _runs(block, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 20):
                at = block.data[a:b].tobytes().find(b"AKIA")
                if at >= 0 and b - a - at >= 20:
                    found.append((a + at, 1, b))
            letters = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
            for a, b in _runs(block, letters, self._window):
                found += [(a + first, 3, a + last) for first, last in self._random(block.data[a:b].tobytes().decode())]
            for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
                text = block.data[a:b].tobytes()
                lower = text.lower()
                if any(name in lower for name in _NAMES):
                    found += [(a + m.start(), 0, a + m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
            if found:
                points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                for a, kind, b in sorted(found):
                    row = int(np.searchsorted(block.offsets, a, "right")) - 1
                    base = points[block.offsets[row]]
                    out[block.first_row + row].append((KINDS[kind], int(points[a] - base), int(points[b] - base)))
        return out


SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)


def find_secrets(docs: DataFrame, keep: list[str] | None = None, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end) for every whole text.

    A null text has none. Every row stays, with the columns `keep` (all by default).
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute(batch: pa.RecordBatch, texts: pa.Array) -> list[pa.Array]:
        spans = SecretScanner(allowed).scan(texts)
        return [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in spans], kind)]

    return with_computed(docs, [StructField("secrets", SPANS)], compute, keep=keep)


def mask_secrets(docs: DataFrame, mark: str = "[secret]", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """The same rows and columns with every secret in `text` replaced by `mark`.

    Spans that overlap are replaced as one. Texts without secrets, and null ones, stay as they are.
    """

    def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, at = [], 0
        for _, a, b in spans:
            if a >= at:
                parts += [text[at:a], mark]
            at = max(at, b)
        return "".join([*parts, text[at:]])

    def compute(batch: pa.RecordBatch, texts: pa.Array) -> list[pa.Array]:
        spans = SecretScanner(allowed).scan(texts)
        if not any(spans):
            return [texts.cast(pa.string())]
        return [pa.array([masked(t.as_py(), s) if s else t.as_py() for t, s in zip(texts, spans, strict=True)], pa.string())]

    return with_computed(docs, [StructField("text", StringType())], compute).select(*docs.columns)

