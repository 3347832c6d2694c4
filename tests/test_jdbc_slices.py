"""Slices of a parallel database read cover every row exactly once.

No database is started: the predicates are evaluated by Spark SQL over
rows built in the test, including NULL keys and keys outside the bounds.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saltveil.sources.jdbc import slice_predicates


@pytest.mark.parametrize("lower,upper,n", [(0, 100, 4), (10, 20, 7), (5, 5, 3), (0, 3, 10), (-50, 50, 1), (1, 2, 4), (9, 1, 3)])
def test_each_row_in_exactly_one_slice(spark, lower, upper, n):
    keys = [None, -1000, lower - 1, lower, lower + 1, (lower + upper) // 2, upper - 1, upper, upper + 1, 10 ** 12]
    df = spark.createDataFrame([(k,) for k in keys], "order_id long")
    preds = slice_predicates("order_id", lower, upper, n)
    # A predicate that is NULL excludes the row, as in the database.
    hits = df.select(sum((F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in preds), F.lit(0)).alias("hits"))
    assert [r.hits for r in hits.collect()] == [1] * len(keys)
    assert len(preds) <= n
