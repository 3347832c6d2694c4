"""Token ids, token files and packed sequences against the tokenizers library."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from saltveil.llm.packing import Limits, Packer, packed_sequences
from saltveil.llm.tokenfile import coded, decoded, read_token_file, write_token_file
from saltveil.llm.tokens import PieceEncoder, encoder, tokenizer_file

BYTE_LEVEL, WORD_LEVEL = "byte_bpe_50k.json", "word_bpe_49k.json"
# Invented texts with white space, punctuation and letters that a piecewise encoding could get wrong.
TEXTS = ["", " ", "  ", "a", " a", "a ", "a  b", "a   b", "\n a", "a\n b \n c\n\n d\t e", "don't  I'll <|endoftext|> x",
         "É́ ́a\x1cb \x85c　d", "Σας ΟΔΟΣ Σ", "a\x1c !\x1d b", "one, two. three!!! l' x_y 1,5 naïve", "ﬁ Ǆ İstanbul",
         "one.\nTwo,\nthree\n4\n(five)\nsix\n", "one.\n\nTwo\n\n\nthree \n four\r\nfive\t\n\tsix", "a\nb \0c\nd", "a\n\u0301b\nÉté! c\n|",
         "the end, the end. " * 400]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_ids_equal_the_library(name):
    path = tokenizer_file(name)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(TEXTS, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder(path).encode(TEXTS)] == want


def test_encoder_forgets_pieces_beyond_its_limit():
    path = tokenizer_file(WORD_LEVEL)
    small, library = PieceEncoder(path, remembered=100), Tokenizer.from_file(path)
    for start in range(0, 2000, 50):
        text = " ".join(f"word{i}" for i in range(start, start + 50))
        assert np.frombuffer(small.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(small.ids) <= 150


@pytest.mark.parametrize("ranks", [[], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], list(range(0, 9000, 7))])
def test_coding_is_reversible(ranks):
    control, data = coded(np.array(ranks, np.uint32))
    assert decoded(control, data, len(ranks)).tolist() == ranks


def documents(spark, texts):
    rows = [(3 * i, t) for i, t in enumerate(texts)] + [(1, None)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def whole_ids(name, texts, end):
    library = Tokenizer.from_file(tokenizer_file(name))
    ids = {3 * i: library.encode(t, add_special_tokens=False).ids + [end] for i, t in enumerate(texts)}
    return dict(sorted((ids | {1: [end]}).items()))


def test_token_file_round_trip(spark, scratch):
    write_token_file(documents(spark, TEXTS), f"{scratch}/tokens", tokenizer_file(BYTE_LEVEL), end_id=2)
    rows = sorted(read_token_file(spark, f"{scratch}/tokens").collect(), key=lambda r: r.doc_id)
    want = whole_ids(BYTE_LEVEL, TEXTS, 2)
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in rows} == want
    starts = np.cumsum([0, *map(len, want.values())])[:-1].tolist()
    assert [r.start for r in rows] == starts


def test_empty_token_file(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    write_token_file(empty, f"{scratch}/tokens", tokenizer_file(BYTE_LEVEL), end_id=2)
    assert read_token_file(spark, f"{scratch}/tokens").count() == 0


def test_packing_keeps_every_id_once(spark):
    texts = TEXTS + ["some words here " * n for n in range(1, 900, 60)]
    limits = Limits(tokens=256, segments=5, loss_tokens=256)
    pieces = packed_sequences(documents(spark, texts).coalesce(1), tokenizer_file(WORD_LEVEL), 1, limits).collect()
    joined: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: p.start):
        own = joined.setdefault(p.doc_id, [])
        assert p.start == len(own)
        own += np.frombuffer(p.token_ids, "<u4").tolist()
    assert joined == {k: v for k, v in whole_ids(WORD_LEVEL, texts, 1).items()}
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        sequences.setdefault(p.sequence_id, []).append(p)
    for own in sequences.values():
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) <= 256 and len(own) <= 5
    total = sum(p.length for p in pieces)
    assert total / (256 * len(sequences)) > 0.9


def test_packer_holds_all_limits():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 300, 200).tolist()
    prompts = [int(n * rng.random()) for n in lengths]
    limits, packer = Limits(tokens=128, segments=4, loss_tokens=60), Packer(Limits(128, 4, 60))
    packer.add(list(range(200)), lengths, prompts)
    placed = [0] * 200
    while packer.waiting():
        pieces = packer.sequence()
        loss = sum(max(0, start + n - max(start, prompts[doc])) for doc, start, n in pieces)
        assert pieces and sum(n for *_, n in pieces) <= limits.tokens and len(pieces) <= limits.segments and loss <= limits.loss_tokens
        for doc, start, n in pieces:
            assert start == placed[doc]
            placed[doc] += n
    assert placed == lengths
