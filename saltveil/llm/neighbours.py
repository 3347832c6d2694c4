"""Nearest neighbours by inner product, with shifted space-filling curves.

A Hilbert curve visits nearby cells of a grid one after another, so vectors close in a
few random directions mostly have close keys. Vectors and queries are sorted along several
curves with directions and shifts of their own; each query is compared with its
neighbours on every curve, and the best of all become its first answer.

How good that answer is depends on the vectors: where they spread evenly in many
directions, no ordering keeps all neighbours together. A second pass therefore goes
through all vectors in blocks, from which only those that beat a query's first answer
are sent on. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURVES = 4
#: Directions and bits for each that make a key.
DIRECTIONS = 8
BITS = 7
#: Vectors compared on each side of a query along a curve.
REACH = 64
#: Vectors and queries that meet in one task of the second pass.
BLOCK_VECTORS = 5_000
BLOCK_QUERIES = 20_000

FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of grid cells, one row of coordinates each, along a Hilbert curve."""
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            # Each half of an axis turns or swaps the finer bits of the first one.
            flip = (axis >> bit) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            if axis is not x[0]:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    """Not NULL, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _along_curves(rows: DataFrame, longest: float) -> DataFrame:
    """Each row once per curve, with its key. Vectors get a coordinate that evens out their lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, asks = _matrix(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False)
            lengths = np.sqrt((vectors ** 2).sum(axis=1))
            # The largest inner product is then the smallest distance.
            rest = np.where(asks, 0, np.sqrt(np.maximum(longest ** 2 - lengths ** 2, 0)))
            points = np.column_stack([vectors, rest]) / np.where(asks, lengths, longest)[:, None]
            for curve in range(CURVES):
                random = np.random.default_rng(curve)
                turned = points @ random.normal(size=(points.shape[1], DIRECTIONS)) / 6 + 0.5 + random.uniform(-0.1, 0.1, DIRECTIONS)
                cells = np.clip(turned * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(cells), curve, np.int32)), pa.array(hilbert_keys(cells, BITS))],
                    ["id", "vector", "asks", "curve", "key"])

    return rows.mapInArrow(run, "id long, vector array<double>, asks boolean, curve int, key long")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def _found(queries: list, ids: list, scores: list) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate([np.zeros(0, kind), *parts]))
               for parts, kind in ((queries, np.int64), (ids, np.int64), (scores, np.float64))]
    return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def _in_windows(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Compare each query with its neighbours in key order; a window may reach into the batch before."""
    last_ids, last = np.zeros(0, np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        asks, ids, vectors = batch.column(2).to_numpy(zero_copy_only=False), batch.column(0).to_numpy(), _matrix(batch.column(1))
        known_ids = np.concatenate([last_ids, ids[~asks]])
        known = vectors[~asks] if last is None else np.concatenate([last, vectors[~asks]])
        places = len(last_ids) + np.cumsum(~asks)[asks]
        out: tuple[list, list, list] = ([], [], [])
        for query, vector, place in zip(ids[asks], vectors[asks], places):
            near = slice(max(0, place - REACH), place + REACH)
            others = known_ids[near] != query
            scores = (known[near][others] * vector).sum(axis=1)
            best = _best(known_ids[near][others], scores, k)
            for part, values in zip(out, (np.full(len(best), query), known_ids[near][others][best], scores[best])):
                part.append(values)
        yield _found(*out)
        last_ids, last = known_ids[-REACH:], known[-REACH:]


def _in_blocks(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """For each query, the ``k`` best vectors of a block that reach its bound."""
    out: tuple[list, list, list] = ([], [], [])
    if queries.num_rows and vectors.num_rows:
        ids, matrix = vectors["id"].to_numpy(), _matrix(vectors["vector"].combine_chunks())
        asked, asking = queries["id"].to_numpy(), _matrix(queries["vector"].combine_chunks())
        bounds = queries["bound"].to_numpy()
        for at in range(0, len(asked), 256):
            rough = asking[at:at + 256] @ matrix.T
            # A matrix product may round differently, so the last digits don't decide yet.
            slack = 1e-9 * (1 + np.abs(rough).max())
            least = bounds[at:at + 256]
            if len(matrix) > k:
                # One more than k, since the query itself may be among them.
                least = np.maximum(np.partition(rough, -k - 1, axis=1)[:, -k - 1], least)
            for i, row in enumerate(rough):
                kept = np.flatnonzero((row >= least[i] - slack) & (ids != asked[at + i]))
                scores = (matrix[kept] * asking[at + i]).sum(axis=1)
                best = _best(ids[kept], scores, k)
                for part, values in zip(out, (np.full(len(best), asked[at + i]), ids[kept][best], scores[best])):
                    part.append(values)
    return pa.Table.from_batches([_found(*out)])


def nearest(df: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows of ``df`` with the largest inner product for each query.

    A row is never its own neighbour. Ties go to the smaller id. NULL and zero vectors,
    and those with a NULL or non-finite component, take no part. Ids must be unique.
    """
    index, asked = (x.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                    .where(_usable(F.col("vector"))) for x in (df, queries))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size = index.agg(F.count("*").alias("n"), F.sqrt(F.max(squares)).alias("longest")).first()

    rows = index.withColumn("asks", F.lit(False)).unionAll(asked.withColumn("asks", F.lit(True)))
    near = (_along_curves(rows, size.longest or 1.0).repartitionByRange("curve", "key").sortWithinPartitions("curve", "key")
            .mapInArrow(lambda batches: _in_windows(batches, k), FOUND).distinct())
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bounds = (near.withColumn("place", F.row_number().over(by_query)).where(F.col("place") == k)
              .select(F.col("query_id").alias("id"), F.col("score").alias("bound")))

    vector_blocks = math.ceil((size.n + 1) / BLOCK_VECTORS)
    query_blocks = math.ceil((asked.count() + 1) / BLOCK_QUERIES)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = (asked.join(bounds, "id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
            .select("*", block(query_blocks).alias("q"), every(vector_blocks).alias("v")))
    right = index.select("*", block(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    found = (left.groupBy("q", "v").cogroup(right.groupBy("q", "v"))
             .applyInArrow(lambda a, b: _in_blocks(a, b, k), FOUND))
    return (found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0))
