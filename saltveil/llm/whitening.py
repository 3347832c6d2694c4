"""Whitening embeddings: uncorrelated directions of equal variance.

Centred vectors become the rows of a matrix in distributed blocks. Its product with its own
transpose is the scatter of the dimensions, small enough to take apart on one machine; a
second product turns every vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.llm.storage import stored
from saltveil.operators.ranking import assign_consecutive

BLOCK = 1024
#: Blocks of rows whose products are summed in one task.
BLOCKS_PER_TASK = 8


@dataclass
class Whitened:
    """``rows``: id, vector, ``offsets`` (n times the vector, less ``sums``) and ``white``, its new coordinates.

    ``explained`` has each coordinate's share of the variance. ``identity_error`` is the largest
    difference between the new coordinates' covariance and the identity.
    """

    rows: DataFrame
    n: int
    sums: list
    explained: list[float]
    identity_error: float


def usable(vector: Column) -> Column:
    """Not NULL, not empty, and every entry a finite number."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def _product(left: BlockMatrix, right: BlockMatrix, blocks_between: int) -> np.ndarray:
    """The small product of a wide and a tall matrix, summed in as many tasks as their blocks need."""
    # Python's own multiply() can't divide the shared dimension, and would sum everything in one task.
    tasks = -(-blocks_between // BLOCKS_PER_TASK)
    found = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(found, left.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray()


def whitened(df: DataFrame, id_col: str, vector_col: str, most: int = 32) -> Whitened:
    """Turn the vectors (arrays of numbers) of ``df`` to their ``most`` strongest directions.

    Every row takes part, repeated ones as often as they occur. Vectors that are NULL, empty or
    hold a NULL, NaN or infinity are left out, and so are those of another length than most.
    Directions without variance are left out too, so equal vectors get no coordinates at all.
    """
    spark = df.sparkSession
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector")).where(usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        none = rows.select("id", "vector", F.col("vector").alias("offsets"), F.array().cast("array<double>").alias("white"))
        return Whitened(none, 0, [], [], 0.0)
    rows = stored(assign_consecutive(rows.where(F.size("vector") == length.length), ["id", "vector"], "at", start=0), "embeddings")
    totals = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    n, sums, width = totals[0].n, [t["sum"] for t in totals], len(totals)
    rows = rows.withColumn("offsets", F.zip_with("vector", F.lit(sums), lambda x, s: x * n - s))

    centred = rows.select("at", array_to_vector(F.transform("offsets", lambda x: x / F.lit(n))).alias("row"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "row"), n, width).toBlockMatrix(BLOCK, BLOCK)
    blocks = -(-n // BLOCK)
    values, vectors = np.linalg.eigh(_product(matrix.transpose(), matrix, blocks) / n)
    total = values.sum()
    kept = [i for i in np.argsort(-values)[:most] if values[i] > total * width * np.finfo(float).eps]
    if not kept:
        return Whitened(rows.select("id", "vector", "offsets", F.array().cast("array<double>").alias("white")), n, sums, [], 0.0)

    turn = vectors[:, kept] / np.sqrt(values[kept])
    parts = [((i // BLOCK, j // BLOCK), DenseMatrix(*part.shape, part.flatten(order="F")))
             for i in range(0, width, BLOCK) for j in range(0, len(kept), BLOCK) for part in [turn[i:i + BLOCK, j:j + BLOCK]]]
    white = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize(parts), BLOCK, BLOCK, width, len(kept)))
    error = np.abs(_product(white.transpose(), white, blocks) / n - np.eye(len(kept))).max()
    turned = callMLlibFunc("getIndexedRows", white.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    turned = turned.select(F.col("index").alias("at"), vector_to_array("vector").alias("white"))
    return Whitened(rows.join(turned, "at").drop("at"), n, sums, (values[kept] / total).tolist(), float(error))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest directions, a row for each direction.

    Entries are rounded down to 64ths first and stored far from zero, as whole numbers.
    ``deviation`` is the exact squared distance from the mean, times the squared number of
    vectors; it is NULL where that is too large for a long.
    """
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    whole = F.when(usable(F.col("embedding")), F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000))
    found = whitened(vectors.select("vec_id", whole.alias("vector")), "vec_id", "vector")
    square = lambda total, x: (total + x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)")
    deviation = F.aggregate("offsets", F.lit(0).cast("decimal(38,0)"), square).try_cast("long")
    return (found.rows.select("id", deviation.alias("deviation"), F.posexplode("white").alias("place", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.lit(found.explained or [0.0]), F.col("place")).alias("explained"),
                    F.lit(found.identity_error).alias("identity_error")))
