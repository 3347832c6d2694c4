"""Language and quality models by held-out accuracy; neighbours by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from saltveil.llm.language import document_languages
from saltveil.llm.neighbours import hilbert_keys, nearest
from saltveil.llm.text_quality import document_quality, isotonic


@pytest.fixture(scope="module")
def documents(spark, sf_dir):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}


def test_languages_of_held_out_documents(spark, sf_dir, documents):
    rows = document_languages(spark, sf_dir).collect()
    assert len(rows) == len(documents)
    held = [r.lang_pred == documents[r.doc_id].lang for r in rows if r.held_out]
    assert len(held) > 100 and np.mean(held) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark, scratch):
    rows = [(i, t, "en") for i, t in enumerate(["plain english words", None, "", "12 34 !!", "more of the words"] * 4)]
    rows += [(100 + i, "der die das und ein", "de") for i in range(8)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    for r in document_languages(spark, scratch).collect():
        text = dict((i, t) for i, t, _ in rows)[r.doc_id]
        assert (r.lang_pred == "und") == (not text or not any(c.isalpha() for c in text))


def test_quality_of_held_out_documents(spark, sf_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    rows = document_quality(spark, sf_dir).collect()
    held = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(held) > 50 and np.mean(held) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)


def test_isotonic_values_ascend():
    assert isotonic(np.array([1, 1, 2, 1]), np.array([0.0, 1.0, 0.25, 1.0])).tolist() == [0.0, 0.5, 0.5, 1.0]


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array([[i, j, k] for i in range(8) for j in range(8) for k in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=12).tolist() for i in range(400)}
    # Equal, unusable and longer vectors.
    vectors |= {i: vectors[0] for i in range(400, 450)}
    odd = {500: None, 501: [0.0] * 12, 502: [float("nan")] * 12, 503: [None] * 12, 504: [float("inf")] * 12}
    vectors[505] = [9 * x for x in vectors[3]]
    df = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>").repartition(3)
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    found: dict[int, list[tuple]] = {}
    for r in sorted(nearest(df, df.where("vec_id % 20 = 0"), 7).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {i for i in vectors if i % 20 == 0}
    for query, got in found.items():
        scores = (matrix * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:7]
        assert [i for i, _ in got] == ids[best].tolist()
        assert np.allclose([s for _, s in got], scores[best], rtol=0, atol=1e-12)
