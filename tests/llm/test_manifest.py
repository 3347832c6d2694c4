"""Manifests against a Merkle tree built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256
from zlib import crc32

import pytest

from saltveil.llm import manifest
from saltveil.llm.manifest import document_proofs, with_proofs


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """(root, siblings of each leaf from below)."""
    siblings, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        above, joined = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for k in range(len(run)):
                for leaf in members[i + k]:
                    siblings[leaf] += run[:k] + run[k + 1:]
            above.append(digest(*run))
            joined.append(sum(members[i:i + 2], []))
        nodes, members = above, joined
    return nodes[0], siblings


def expected(groups: dict[str | None, list[str]]) -> dict[str, tuple[str, str, list[str]]]:
    """leaf: (subroot, root, siblings)."""
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree(groups[g]) for g in order]
    root, upper = tree([t[0] for t in trees])
    return {leaf: (subroot, root, own + rest) for g, (subroot, siblings), rest in zip(order, trees, upper)
            for leaf, own in zip(groups[g], siblings)}


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "RUN_LEVELS", levels)
    sizes = {None: 5, "": 1, "en": 70, "é": 33, "z": 2}
    rows = [(i, g, digest(str(i), g or "-"), "kept") for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    groups = {g: [r[2] for r in rows if r[1] == g] for g in sizes}
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "id long, `a.b` string, leaf string, proofs string").repartition(5)
    found = with_proofs(df, "leaf", "a.b", "id").collect()
    assert {r.leaf: (r.subroot, r.root, [s.digest for s in r.proof if s.digest]) for r in found} == expected(groups)
    assert {(r.id, r["a.b"], r.leaf, r.proofs) for r in found} == set(rows)


def test_needed_nodes_are_the_fewest():
    # Leaves 3 and 4 of 6 derive none of each other's siblings below the root's children.
    assert manifest.missing_nodes(3, 4, 6) == [(0, 2), (0, 5), (1, 0)]
    assert manifest.missing_nodes(0, 5, 6) == []


def test_documents_with_odd_rows(spark, scratch):
    rows = [(i, None if i % 5 == 0 else "en", "web", None if i % 4 == 0 else 3, t)
            for i, t in enumerate(["abc", "", None, "é" * 9, "abc", "long " * 5000] * 12)]
    rows.append((None, "en", None, 1, "without an id"))
    schema = "doc_id long, lang string, source string, n_chars long, text string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    found = document_proofs(spark, scratch).collect()

    def leaf(row, more=0):
        doc_id, lang, source, n_chars, text = row
        values = (doc_id, source, lang, None if n_chars is None else n_chars + more, text)
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    want = expected({lang: [leaf(r) for r in ordered if r[1] == lang] for lang in (None, "en")})
    by_leaf = {leaf(r): r for r in rows}
    assert len(found) == len(rows)
    for r in found:
        subroot, root, siblings = want[r.leaf]
        row = by_leaf[r.leaf]
        assert (r.doc_id, r.subroot, r.root, r.proof_sha256) == (row[0], subroot, root, digest(*siblings))
        changed = row[0] is not None and crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
        assert r.verified == (not changed) == (r.folded_root == root)


def test_no_documents(spark):
    assert with_proofs(spark.createDataFrame([], "id long, g string, leaf string"), "leaf", "g", "id").count() == 0
