"""Rare insults, one-sided labels, and random keys beside ordinary strings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from lakeload.llm.secrets import SecretScanner
from lakeload.llm.toxicity import train

# Made-up keys for the test: a name, the characters after it and how many.
KEYS = [
    ("key-", "0123456789ABCDEF", 32), ("pk_", "0123456789abcdef", 22), ("sk_live_", "abcdefghijklmnopqrstuvwxyz0123456789", 24),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 40),
]


@pytest.mark.parametrize("name, characters, length", KEYS)
def test_most_random_keys_are_found(name, characters, length):
    draw = random.Random(5)
    keys = ["".join(draw.choices(characters, k=length)) for _ in range(300)]
    spans = SecretScanner().scan(pa.array([f"see {name}{k} there" for k in keys]))
    assert sum(any(kind == "entropy" for kind, _, _ in s) for s in spans) >= 0.9 * len(keys)
    assert all(a >= 4 and b <= 4 + len(name) + length for s in spans for _, a, b in s)


def test_ordinary_strings_are_let_go():
    texts = [
        "/Docs/2021/03/14/Quick-Brown-Foxes-Jump-Over", "/2021/03/14/quick-brown-foxes-jump-over-lazy-dogs", "a-very-long-title-with-42-words-and-7-numbers", "snake_case_name_of_version_12_build_7",
        "THE_QUICK_BROWN_FOX_JUMPS_OVER_13_LAZY_DOGS", "123e4567-e89b-12d3-a456-426614174000", "12345678901234567890", "",
    ]
    assert SecretScanner().scan(pa.array(texts)) == [[]] * len(texts)


@pytest.mark.parametrize("known, want", [([0, 0], 0), ([1, 1], 1), ([], 0)])
def test_labels_of_one_class_score_every_text(known, want):
    model = train(pa.array(["some words", "more words"][: len(known)], pa.string()), np.array(known))
    score = model.score(pa.array(["words", "", None, "..."]))
    assert np.allclose(score, want)
