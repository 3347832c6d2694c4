"""Parallel reads from a relational database over JDBC.

A table is read as ``n`` slices over a numeric split column. The slice
predicates cover the whole key space: the first slice also takes keys
below the lower bound and NULL keys, the last takes keys at or above the
upper bound, so no row is lost or doubled at slice edges whatever bounds
are chosen. Each slice runs as one task, with its predicate pushed into
the database's own query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def slice_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL predicates, one per slice, that partition every possible key exactly once."""
    if n < 1:
        raise ValueError("need at least one slice")
    if n > 1 and upper <= lower:
        # Bounds that span nothing say nothing about the keys, so remainders part them.
        return [f"MOD({column}, {n}) = 0 OR {column} IS NULL",
                *[f"MOD({column}, {n}) IN ({i}, {i - n})" for i in range(1, n)]]
    step = max(1, (upper - lower) // n)
    edges = [lower + i * step for i in range(1, n) if lower + i * step < upper]
    if not edges:
        return ["1 = 1"]
    preds = [f"{column} < {edges[0]} OR {column} IS NULL"]
    for lo, hi in zip(edges, edges[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {edges[-1]}")
    return preds


def scan_jdbc(spark: SparkSession, url: str, table: str, split_column: str, lower: int, upper: int,
              num_slices: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_slices`` parallel slices over ``split_column``.

    ``lower`` and ``upper`` only shape the slices (for example the column's
    minimum and maximum); rows outside them are still read.
    """
    return spark.read.jdbc(url, table, predicates=slice_predicates(split_column, lower, upper, num_slices),
                           properties=dict(properties or {}))
