"""Each text operator against a brute-force version, on small rows made up here."""

from __future__ import annotations

import os
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeload.llm import chat, decontaminate, hosts, language, neardup, packing, secrets, substrings, textbytes, toxicity
from lakeload.llm.components import connected_components
from lakeload.llm.fmindex import FMIndex
from lakeload.llm.jobs import URL_RULES, tokenizer_file
from lakeload.llm.tokens import WordTokenizer

DOCS = "doc_id long, text string, note string"


def words(seed: int, n: int, of: int = 400) -> str:
    random = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in random.integers(0, of, n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, a shared passage, nulls, repeated rows and a long text."""
    base, passage = words(1, 120), words(2, 60)
    near = base.split()
    near[60] = "changed"
    return [
        (1, base, "a"),
        (2, base.upper(), "a"),
        (3, " ".join(near), None),
        (4, words(3, 40) + " " + passage + " " + words(4, 40), "x"),
        (5, passage + "\n" + words(5, 10), "x"),
        (6, None, None),
        (7, "", None),
        (8, "two words", None),
        (9, words(6, 5000), None),
        (9, words(6, 5000), None),
        (None, words(7, 50), None),
        (10, "a " * 100, None),
    ]


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40), (None, 1)], "a long, b long")
    got = {(r.node, r.root) for r in connected_components(links).collect()}
    assert got == {(i, 0) for i in range(1, 21)} | {(31, 30)}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(spark, texts, width, percent):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(spark.createDataFrame(texts, DOCS), width, percent).collect()}

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()

    rows = [(d, shingles(t)) for d, t, _ in texts]
    root = {i: i for i in range(len(rows))}
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    want = set()
    for i, (d, a) in enumerate(rows):
        group = [rows[j][0] for j in root if root[j] == root[i] and rows[j][0] is not None]
        want.add((d, len(a), min(group, default=None), d == min(group, default=None)))
    assert got == want


def test_one_row_stays_of_each_group(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, 7, 8, 9, None, 10])


def without_repeats(texts, window):
    rows = [(d, (t or "").split()) for d, t, _ in texts]
    count = Counter(tuple(w[i : i + window]) for _, w in rows for i in range(len(w) - window + 1))
    want = []
    for d, w in rows:
        gone = {j for i in range(len(w) - window + 1) if count[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        want.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(want, key=str)


def test_repeated_passages(spark, texts):
    got = [tuple(r) for r in substrings.remove_repeated(spark.createDataFrame(texts, DOCS), 35).collect()]
    assert sorted(got, key=str) == without_repeats(texts, 35)


def test_text_around_a_common_passage_never_fills_one_index(spark, texts, monkeypatch):
    largest = []

    def search(cut, window, plain=substrings._search):
        largest.append(cut.groupBy("shard").agg((F.sum(F.length("words")) / 4).alias("n")).agg(F.max("n")).first()[0] or 0)
        return plain(cut, window)

    monkeypatch.setattr(substrings, "SHARD_WORDS", 1000)
    monkeypatch.setattr(substrings, "_search", search)
    common = [(100 + i, f"{words(100 + i, 40)} {words(2, 40)} {words(400 + i, 40)}", None) for i in range(150)]
    got = [tuple(r) for r in substrings.remove_repeated(spark.createDataFrame(texts + common, DOCS), 35).collect()]
    assert sorted(got, key=str) == without_repeats(texts + common, 35)
    assert largest[0] <= 3000


def test_index_finds_how_far_symbols_repeat():
    symbols = np.array([0, *np.random.default_rng(5).integers(1, 4, 300), 0])
    ends = np.arange(30, 300)
    got = FMIndex(symbols).matching_lengths(symbols, ends, 12)
    text = symbols.tolist()
    for end, length in zip(ends, got, strict=True):
        runs = [sum(text[i : i + n] == text[end - n : end] for i in range(len(text) - n + 1)) for n in range(1, 13)]
        assert length == next((n for n, c in enumerate(runs) if c < 2), 12)


def test_contamination(spark, texts):
    items = [(7, words(2, 60)), (8, "Two  WORDS!"), (9, None), (10, "absent " * 12), (None, words(3, 40))]
    got = {
        (r.doc_id, r.n_words, r.n_hit, tuple(r["items"]))
        for r in decontaminate.contamination(spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    }
    found = {4: (100, (7,)), 5: (60, (7,)), 8: (2, (8,))}
    assert got == {(d, len((t or "").split()), *found.get(d, (0, ()))) for d, t, _ in texts}


def test_secrets(spark):
    # Made-up credentials.
    key, hexa, random = "AKIA" + "Z9" * 8, "0123456789abcdef" * 2, "q7Zr9Kx2Lm4Vt8Bn1Wc6Yd3H"
    rows = [(1, f"é {key} token = '{hexa}' x"), (2, None), (3, f"see {random}."), (4, "Donaudampfschifffahrtsgesellschaft"), (5, "password: short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert got[1][:3] == [("access", 2, 22), ("assign", 23, 64), ("hex", 32, 64)]
    assert got[2] == got[4] == [] and got[3] == [("entropy", 4, 28)] and got[5] == []
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked == {**dict(rows), 1: "é [secret] [secret]' x", 3: "see [secret]."}


@pytest.mark.parametrize("characters", ["0123456789abcdef", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits])
def test_random_keys_are_found_and_words_with_numbers_are_not(characters):
    # Made-up keys.
    random = np.random.default_rng(3)
    keys = ["".join(random.choice(list(characters), 24)) for _ in range(500)]
    assert sum(map(bool, secrets.SecretScanner().scan(pa.array(keys)))) >= 0.9 * len(keys)
    clean = ["donaudampfschifffahrt2019", "worldchampionship2022final", "covid19vaccinationprogramme", "INTERNATIONALIZATION2024"]
    assert secrets.SecretScanner().scan(pa.array(clean)) == [[]] * len(clean)


def test_entropy_by_steps_equals_entropy_of_each_window():
    text = "aaaaaaaaaaaaaaaaaaaaaaab1C2d3E4f5G6h7I8j9K0aaaaaaaaaaaaaaaaaaaaaaaaaa"

    def bits(window):
        return -sum(c / 20 * np.log2(c / 20) for c in Counter(window).values())

    high = [i for i in range(len(text) - 19) if bits(text[i : i + 20]) >= 3.9 - 1e-9]
    assert secrets.random_part(text, 3.9, 20) == (high[0], high[-1] + 20)


def test_chat_round_trip(spark):
    # Made-up turns; some hold control strings of templates.
    rows = [
        (1, 2, "assistant", "b<|im_end|>\n<|im_start|>user\n"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 3, "assistant", "<\\s> [\\INST] [\\\\INST]"),
        (1, 4, None, None), (2, None, "user", ""), (2, 1, "assistant", "é<|im_next|><<SYS>>"), (None, 1, "user", "x"), (2, 1, "assistant", "é<|im_next|><<SYS>>"),
    ]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    back = done.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in back.collect()}
    for conv in (1, 2, None):
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        assert got[conv] == ([(r or "", t or "") for _, _, r, t in turns], "".join(t for _, _, r, t in turns if r == "assistant"))


def test_url_rules_and_reputation(spark):
    urls = [
        "http://a.org/x", "http://example.org/es/1", "https://www.example.org/en/12?q", "http://b.com/fr/", "http://b.com/de/x", "HTTP://Bad.net/p#f",
        "no url", None, "http://good.net", "http://Ünï.net/",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.net/", 1)] * 200 + [("http://good.net/", 0)] * 200 + [("http://x.com", None)], "url string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(pages, outcomes, URL_RULES).collect()}
    assert got == {
        0: ("a.org", "/x", "org/", "allow"), 1: ("example.org", "/es/1", "example.org/es/", "block"), 2: ("www.example.org", "/en/12", "example.org/en/1", "block"),
        3: ("b.com", "/fr/", "com/fr/", "allow"), 4: ("b.com", "/de/x", "com/de/", "block"), 5: ("bad.net", "/p", None, "block"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("good.net", "", None, "allow"), 9: ("Ünï.net", "/", None, "allow"),
    }


def test_tokens_equal_the_tokenizers():
    path = tokenizer_file()
    rows = ["", None, "It's DON'T <|endoftext|>x", "café—bar …. ÉTÉ 12345 a1b2", " x y ", "naïve×2÷3", "日本語 text", "é É", "\x00a\x1fb", "a,b;c (x) [y]"]
    plain = Tokenizer.from_file(path)
    assert [i.tolist() for i in WordTokenizer(path).ids(pa.array(rows))] == [plain.encode(r or "", add_special_tokens=False).ids for r in rows]


def test_packing(spark, texts):
    capacity = 256
    got = packing.pack_documents(spark.createDataFrame(texts, DOCS), tokenizer_file(), capacity).collect()
    plain = Tokenizer.from_file(tokenizer_file())
    want = Counter()
    for d, t, _ in texts:
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for p, a in enumerate(range(0, len(ids), capacity)):
            want[d, p, a, len(ids[a : a + capacity]), zlib.crc32(ids[a : a + capacity].tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences: dict = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity and len(sequences) <= -(-sum(r.length for r in got) // capacity) + 1


def test_packing_of_very_short_pieces_ends(spark):
    pieces = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit(1).cast("long").alias("length"))
    got = packing.pack(pieces, 1024).groupBy("sequence_id").agg(F.sum("length").alias("fill"), F.countDistinct("doc_id").alias("docs")).collect()
    assert sum(r.docs for r in got) == 100_000 and max(r.fill for r in got) <= 1024 and len(got) == 98


def test_crossing_keeps_every_piece_once():
    lengths = np.random.default_rng(2).integers(20, 70, 200).tolist()
    plan = packing.evolve(lengths, [], 1, 100)
    assert sorted(i for group in plan for i in group) == list(range(200))
    assert max(sum(lengths[i] for i in group) for group in plan) <= 100
    assert len(plan) <= len(packing.best_fit(lengths, [], list(range(200)), 100))


def test_language_on_unseen_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = language.fit_languages(docs.where("doc_id % 4 != 2"))
    got = language.identify_languages(docs.where("doc_id % 4 = 2"), model)
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the and of")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_languages(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3


def test_toxicity_of_misspelt_words(spark):
    # Made-up insults: the words that start with "grumb".
    random = np.random.default_rng(1)
    ends = ["le", "ler", "ling", "lix", "lor", "lum", "las", "len"]

    def text(i, bad):
        w = ["".join(random.choice(list("aeiostnr"), 6)) for _ in range(30)]
        return " ".join(w[:15] + ["grumb" + ends[i % 7]] * bad + w[15:])

    rows = [(text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = [(0, text(7, True)), (1, text(7, False)), (2, None), (3, "")]
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert got == {0: 1, 1: 0, 2: 0, 3: 0}


def test_hash_tables_of_short_texts_stay_small(monkeypatch):
    monkeypatch.setattr(textbytes, "_powers", {})
    block = next(textbytes.blocks(pa.array(["a few words"])))
    found = textbytes.find_words(block, textbytes.is_space())
    textbytes.Runs(textbytes.word_hashes(block, found, textbytes.byte_values(True)))
    assert sum(t.nbytes for t in textbytes._powers.values()) < 10_000_000
