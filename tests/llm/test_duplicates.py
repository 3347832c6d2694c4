"""Passages, substrings and near duplicates against brute force over small invented texts."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from saltveil.llm import passages, simhash, substrings
from saltveil.llm.passages import without_repeated_passages
from saltveil.llm.simhash import codeword_indices, near_duplicates
from saltveil.llm.substrings import without_repeated_strings
from saltveil.operators.identity import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)

    def word() -> str:
        return "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))

    shared = [" ".join(word() for _ in range(90)) for _ in range(3)]
    out: dict[int, str | None] = {}
    for i in range(60):
        own = " ".join(word() for _ in range(rng.choice([0, 5, 40, 300])))
        out[100 - i] = own if i % 3 else f"{own}\n{rng.choice(shared)}  {own[:80]}"
    copy = out[41]
    # Copies, near copies, repeats within a text, and odd rows.
    return out | {1: copy, 2: copy, 3: f"{copy} end", 4: "x " * 700, 5: None, 6: "", 7: " \t\n", 8: "é" * 500}


@pytest.fixture(scope="module")
def table(spark, texts):
    rows = [(i, text, "kept out", 0) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, known int").repartition(3)


@pytest.mark.parametrize("small", [False, True])
def test_passages_equal_brute_force(table, texts, small, monkeypatch):
    if small:
        monkeypatch.setattr(passages, "BUCKET_BYTES", 5_000)
    first: dict[tuple, int] = {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at:at + 13]), i)
    want = {}
    for i, own in words.items():
        gone = {k for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < i for k in range(at, at + 13)}
        want[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(table).collect()}
    assert got == want


@pytest.mark.parametrize("small", [False, True])
def test_substrings_equal_brute_force(table, texts, small, monkeypatch):
    if small:
        monkeypatch.setattr(substrings, "BUCKET_BYTES", 5_000)
    length = 200
    data = {i: (t or "").encode() for i, t in texts.items()}
    count: dict[bytes, int] = {}
    for own in data.values():
        for at in range(len(own) - length + 1):
            count[own[at:at + length]] = count.get(own[at:at + length], 0) + 1
    want = {}
    for i, own in data.items():
        gone = bytearray(len(own))
        for at in range(len(own) - length + 1):
            if count[own[at:at + length]] > 1:
                gone[at:at + length] = b"\x01" * length
        spans = len(re.findall(b"\x01+", bytes(gone)))
        want[i] = (len(own), sum(gone), spans, bytes(b for b, g in zip(own, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in without_repeated_strings(table, length).collect()}
    assert got == want


def test_near_duplicates_equal_brute_force(spark, table, texts):
    def bits(text: str | None) -> int:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: bits(t) for i, t in texts.items()}
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            label[a] = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(table).collect()}
    assert got == {i: (prints[i], label[i]) for i in prints}


@pytest.mark.parametrize("compared", [1, 4, 1000])
def test_links_equal_brute_force_however_crowded_the_keys(spark, compared, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED", compared)
    rng = random.Random(5)
    prints = {0, 1 << 63}
    for _ in range(12):
        center = rng.getrandbits(64)
        prints |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(25)}
    prints = sorted(prints)
    label = {p: i for i, p in enumerate(prints)}
    changed = True
    while changed:
        least = {a: min(label[b] for b in prints if (a ^ b).bit_count() <= 2) for a in prints}
        changed, label = least != label, least
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    groups = spark.createDataFrame(rows, "node long, fingerprint long").selectExpr(f"CAST(node AS {simhash.KEY}) AS node", "fingerprint")
    got = {int(r.node): int(r.label) for r in connected_components(groups, simhash._linked(groups)).collect()}
    assert got == {i: label[p] for i, p in enumerate(prints)}


def test_near_duplicates_of_rows_without_an_id(spark):
    rows = [(None, "one two three four"), (None, "five six seven eight"), (None, "nine ten"), (7, "nine ten")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 7), (7, 7)]


def test_words_one_bit_apart_share_a_codeword():
    import numpy as np

    words = np.random.default_rng(0).integers(0, 1 << 23, 300)
    for word, indices in zip(words, codeword_indices(words)):
        assert len(set(indices)) in (1, 6)
        for other in codeword_indices(word ^ (1 << np.arange(23))):
            assert set(indices) & set(other)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for result in (without_repeated_passages(empty), without_repeated_strings(empty), near_duplicates(empty)):
        assert result.count() == 0
