"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf. Leaves are paired up to one root per group of rows, and the groups'
roots again up to one root for the dataset, so a row with its proof can be checked against
a single published digest. Node digests are the lower-case hex SHA-256 of their children's
hex text; a last node without a partner is hashed alone.

Proofs are made for runs of neighbouring leaves together. A run needs few nodes that it
can't derive from its own leaves. Their places follow from the run's ends and the size of
the tree, so each run fetches exactly these, once, derives all nodes that its proofs share
and then writes the proof of each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saltveil.llm.storage import stored

#: A run holds 2 ** RUN_LEVELS leaves of one tree, and so many levels are climbed in one task.
RUN_LEVELS = 10

NODE = "tree string, size long, level int, at long, digest string"
_NODE = pa.schema([("tree", pa.string()), ("size", pa.int64()), ("level", pa.int32()), ("at", pa.int64()),
                   ("digest", pa.string())])
PROOF = "array<struct<on_left boolean, digest string>>"
_STEP = pa.struct([("on_left", pa.bool_()), ("digest", pa.string())])


def parent(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def levels_above(nodes: list[str], most: int) -> Iterator[list[str]]:
    """The levels above neighbouring nodes, of which the first has an even place on each level."""
    for _ in range(most):
        nodes = [parent(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        yield nodes


def missing_nodes(first: int, last: int, size: int) -> list[tuple[int, int]]:
    """(level, place) of the nodes that leaves first..last of a tree need besides their own."""
    level, found = 0, []
    while size > 1:
        if first % 2:
            found.append((level, first - 1))
        if last % 2 == 0 and last + 1 < size:
            found.append((level, last + 1))
        first, last, size, level = first // 2, last // 2, (size + 1) // 2, level + 1
    return found


def run_proofs(first: int, leaves: list[str], size: int, fetched: dict[tuple[int, int], str]) -> list[list[tuple[bool, str]]]:
    """The proof of each leaf of a run: (stands on the left, digest) of the sibling on each level; no sibling: no digest."""
    own, proofs, level = dict(enumerate(leaves, first)), [[] for _ in leaves], 0
    last = first + len(leaves) - 1
    while size > 1:
        own |= {at: digest for (on, at), digest in fetched.items() if on == level}
        for i, proof in enumerate(proofs, first):
            at = i >> level
            proof.append((at & 1 == 1, own[at ^ 1] if at ^ 1 < size else ""))
        level += 1
        own = {at: parent(*(own[child] for child in (2 * at, 2 * at + 1) if child < size))
               for at in range(first >> level, (last >> level) + 1)}
        size = (size + 1) // 2
    return proofs


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with ``at``, their place in their tree, and ``size``, the leaves of that tree.

    Rows are sorted across the cluster and written, so that rows keep their places whoever
    reads them. Counts per sorted part then give the places, also of a tree in many parts.
    """
    rows = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("_row", F.monotonically_increasing_id()), "manifest_leaves")
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return (rows.join(parts, ["tree", "_part"]).withColumn("at", F.col("_row") + F.col("_shift"))
            .drop("_row", "_part", "_shift"))


def _climbed(nodes: DataFrame, every_level: bool) -> DataFrame:
    """The nodes up to RUN_LEVELS above neighbouring ones: all of them, or only the highest of each run."""

    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        tree, size, level, at = (table[c][0].as_py() for c in ("tree", "size", "level", "at"))
        digests = table["digest"].to_pylist()
        levels = [digests, *levels_above(digests, min(RUN_LEVELS, (size - 1).bit_length() - level))]
        rows = [(tree, size, level + up, (at >> up) + i, digest) for up, row in enumerate(levels)
                if (up if every_level else up == len(levels) - 1) for i, digest in enumerate(row)]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _NODE)], schema=_NODE)

    return (nodes.select("tree", "size", "level", "at", "digest")
            .groupBy("tree", F.shiftright("at", RUN_LEVELS)).applyInArrow(climb, NODE))


@dataclass
class Forest:
    """Placed leaves; the highest node that each run makes alone; all nodes from there up; the trees' roots."""

    leaves: DataFrame
    runs: DataFrame
    nodes: DataFrame
    roots: DataFrame


def _forest(rows: DataFrame, order: list[str]) -> Forest:
    leaves = stored(placed(rows, order), "manifest_places")
    runs = nodes = last = stored(_climbed(leaves.withColumn("level", F.lit(0)), every_level=False), "manifest_runs")
    height = ((leaves.agg(F.max("size")).first()[0] or 1) - 1).bit_length()
    for level in range(RUN_LEVELS, height, RUN_LEVELS):
        last = stored(_climbed(last.where((F.col("level") == level) & (F.col("size") > 1 << level)), every_level=True), "manifest_nodes")
        nodes = nodes.unionAll(last)
    top = F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    return Forest(leaves, runs, nodes, nodes.where(F.col("level") == top).select("tree", F.col("digest").alias("subroot")))


def _prove(table: pa.Table, path: pa.Table) -> pa.Table:
    table, path = table.sort_by("at"), path.to_pylist()[0]
    fetched = {(x["level"], x["at"]): x["digest"] for x in path["fetched"] or ()}
    upper = [(x["on_left"], x["digest"]) for x in path["upper"]]
    proofs = [own + upper for own in run_proofs(table["at"][0].as_py(), table["digest"].to_pylist(),
                                                table["size"][0].as_py(), fetched)]
    steps = [step for proof in proofs for step in proof]
    steps = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], f.type) for i, f in enumerate(_STEP)], fields=list(_STEP))
    ends = pa.array(np.cumsum([0, *map(len, proofs)]), pa.int32())
    table = table.append_column("proof", pa.ListArray.from_arrays(ends, steps))
    for name in ("subroot", "root"):
        table = table.append_column(name, pa.array([path[name]] * len(proofs), pa.string()))
    return table


def _proved(forest: Forest, above: DataFrame) -> DataFrame:
    """The leaves with their proofs; ``above`` has what follows each tree's root: ``tree``, ``upper``, ``root``."""

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(tree, run, level, at) for tree, size, run in zip(*(c.to_pylist() for c in batch.columns))
                    for level, at in missing_nodes(run << RUN_LEVELS, min(run + 1 << RUN_LEVELS, size) - 1, size)]
            kinds = (pa.string(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 4, kinds)],
                                             ["tree", "run", "level", "at"])

    # A run's highest node has the run's number as its place.
    runs = forest.runs.select("tree", "size", F.col("at").alias("run"))
    fetched = (runs.mapInArrow(wanted, "tree string, run long, level int, at long")
               .join(forest.nodes.select("tree", "level", "at", "digest"), ["tree", "level", "at"])
               .groupBy("tree", "run").agg(F.collect_list(F.struct("level", "at", "digest")).alias("fetched")))
    paths = runs.join(fetched, ["tree", "run"], "left").join(forest.roots, "tree").join(above, "tree")
    schema = StructType([*forest.leaves.schema, *StructType.fromDDL(f"proof {PROOF}, subroot string, root string")])
    return (forest.leaves.groupBy("tree", F.shiftright("at", RUN_LEVELS).alias("run"))
            .cogroup(paths.groupBy("tree", "run")).applyInArrow(_prove, schema))


def with_proofs(df: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to rows whose leaf digest is in the column ``digest``.

    Rows of one ``group`` (a string column; NULL is a group of its own and comes first) make a
    tree in ascending ``order``, NULL first; rows equal in it are ordered by their digest. The
    groups' roots make the upper tree, in the order of the groups' UTF-8 bytes. ``proof`` lists
    the siblings from the leaf to the root, level by level, with an empty digest where a node has none. An empty table gives no rows.
    """
    rows = df.select(F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`")), F.lit("")).alias("tree"),
                     F.col(f"`{order}`").alias("order"), F.col(f"`{digest}`").alias("digest"),
                     F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns)]).alias("row"))
    groups = _forest(rows, ["order", "digest"])
    top = _forest(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("subroot").alias("digest")), ["group"])
    nothing = top.roots.select("tree", F.array().cast(PROOF).alias("upper"), F.col("subroot").alias("root"))
    above = _proved(top, nothing).select(F.col("group").alias("tree"), F.col("proof").alias("upper"), "root")
    return _proved(groups, stored(above, "manifest_groups")).select(
        *[F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(df.columns)], "proof", "subroot", "root")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(
        F.when(step["on_left"], F.concat(step["digest"], below)).otherwise(F.concat(below, step["digest"])), 256))


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of values that can't run into each other: each with its length in bytes, NULL as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every document against one root, and show that a changed length is noticed.

    A seventh of the documents, chosen by their id, is checked as if its ``n_chars`` were one
    higher; such a document must not verify, unless its ``n_chars`` is NULL.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    digest = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"),
                         F.when(tampered, digest(F.col("n_chars") + 1)).alias("changed"))
    return (with_proofs(leaves, "leaf", group="lang", order="doc_id")
            .select("doc_id", "leaf", "subroot", "root",
                    F.sha2(F.concat_ws("", F.transform("proof", lambda step: step["digest"])), 256).alias("proof_sha256"),
                    folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
