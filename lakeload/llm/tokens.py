"""Token ids of many texts, with each distinct word tokenized once.

The tokenizer this serves drops white space, lowers case and never joins letters, digits and
punctuation in one token. So a text's ids are those of its words, one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakeload.llm import textbytes as tb

_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
#: Memory for the ids of known words, about, and what one word takes besides its ids.
REMEMBERED_BYTES, _WORD_BYTES = 48 << 20, 130


def _classes() -> np.ndarray:
    """Kinds of ASCII bytes. Marks that can join letters in a token or name a special token are `other`."""
    table = np.full(256, _OTHER, np.uint8)
    table[tb.is_space()] = _SPACE
    table[[*range(65, 91), *range(97, 123)]] = _LETTER
    table[48:58] = _DIGIT
    table[[b for b in b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = _MARK
    return table


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordTokenizer:
    """Ids of whole texts by a word-splitting tokenizer file.

    Remembers the ids of words seen before, and starts afresh when they take more than REMEMBERED_BYTES.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._kinds = _classes()
        self._values = tb.byte_values(fold_case=True)
        self._characters = _byte_characters()
        self._known: dict[int, bytes] = {}
        self._held = 0

    def _pieces(self, block: tb.Block) -> tuple[tb.Words, np.ndarray]:
        """Runs of one kind; a word that holds a byte of kind `other` stays whole."""
        kind = self._kinds[block.data]
        latin = np.flatnonzero((block.data[:-1] == 0xC3) & (block.data[1:] != 0x97) & (block.data[1:] != 0xB7))
        kind[latin], kind[latin + 1] = _LETTER, _LETTER
        words = tb.find_words(block, tb.is_space())
        other = np.concatenate([[0], np.cumsum(kind == _OTHER)])
        mixed = other[words.stop] > other[words.start]
        inside = np.zeros(len(kind) + 1, np.int8)
        np.add.at(inside, words.start[mixed], 1)
        np.add.at(inside, words.stop[mixed], -1)
        kind[np.cumsum(inside[:-1]) > 0] = _OTHER
        edge = np.ones(len(kind) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[words.start], edge[words.stop] = True, True
        edges = np.flatnonzero(edge)
        full = np.flatnonzero(kind[edges[:-1]] != _SPACE)
        start, stop = edges[full], edges[full + 1]
        return tb.Words(start, stop, np.searchsorted(start, block.offsets)), kind[start]

    def _ids(self, word: bytes, kind: int) -> bytes:
        text = word.decode()
        if kind == _LETTER:
            letters = "".join(map(self._characters.__getitem__, text.lower().encode()))
            ids = [t.id for t in self._tokenizer.model.tokenize(letters)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids in turn, unsigned 32-bit."""
        for block in tb.blocks(texts):
            words, kinds = self._pieces(block)
            hashes, place, inverse = np.unique(tb.word_hashes(block, words, self._values), return_index=True, return_inverse=True)
            if self._held > REMEMBERED_BYTES:
                self._known.clear()
                self._held = 0
            known, parts = self._known, []
            for h, i in zip(hashes.tolist(), place.tolist(), strict=True):
                ids = known.get(h)
                if ids is None:
                    ids = known[h] = self._ids(block.data[words.start[i] : words.stop[i]].tobytes(), kinds[i])
                    self._held += _WORD_BYTES + len(ids)
                parts.append(ids)
            size = np.array([len(p) // 4 for p in parts], np.int64)
            table = np.frombuffer(b"".join(parts), "<u4")
            count = size[inverse]
            end = np.concatenate([[0], np.cumsum(count)])
            shift = np.repeat((np.cumsum(size) - size)[inverse] - end[:-1], count)
            ids = table[np.arange(end[-1]) + shift] if len(table) else np.zeros(0, "<u4")
            bounds = end[words.first]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                yield ids[a:b]
