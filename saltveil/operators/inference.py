"""What an undocumented database doesn't say: which columns relate, and which identify a row.

Both work from the data alone and report names and shares, never values.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.operators.common import union_all, written
from saltveil.session import ensure_checkpoint_dir

#: Longer values are compared by their digest, so that rows stay small.
LONG_VALUE = 48
#: Rows of a table that candidate keys are tried on first, and rows that refute a candidate.
TRIED_ROWS = 20_000
REFUTING_GROUPS = 1_000


def _cell(column: str) -> Column:
    text = F.col(f"`{column}`").cast("string")
    return F.when(F.octet_length(text) > LONG_VALUE, F.concat(F.lit("sha256 "), F.sha2(text, 256))).otherwise(text)


def infer_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ordered pair of columns of one type that share a value: child, parent and how far they overlap.

    An index from each value to the columns that hold it is built once, for all columns
    together. Values held by the same columns are then summed up, so pairs are formed per set of
    columns and not per value. ``containment`` is the share of the child's distinct values that
    the parent holds, ``row_containment`` that of its rows; ``parent_unique`` is true if no value
    stands in two rows of the parent.
    """
    cells = union_all([df.select(F.inline(F.array(*[
        F.struct(F.lit(f"{name}.{f.name}").alias("column"), F.lit(f.dataType.simpleString()).alias("type"), _cell(f.name).alias("value"))
        for f in df.schema]))) for name, df in tables.items()])
    # A frequent value is one row per task before it is shuffled.
    counted = cells.where(F.col("value").isNotNull()).groupBy("type", "value", "column").agg(F.count("*").alias("n"))
    held = counted.groupBy("type", "value").agg(F.array_sort(F.collect_list(F.struct("column", "n"))).alias("held"))
    sets = (held.select(F.col("held.column").alias("columns"), F.inline("held"))
            .groupBy("columns", "column").agg(F.count("*").alias("n_values"), F.sum("n").alias("n_rows"), F.max("n").alias("most")))
    ensure_checkpoint_dir(cells.sparkSession)
    sets = sets.checkpoint()
    whole = sets.groupBy("column").agg(F.sum("n_values").alias("all_values"), F.sum("n_rows").alias("all_rows"), F.max("most").alias("most"))
    shared = (sets.select(F.col("column").alias("child"), F.explode("columns").alias("parent"), "n_values", "n_rows")
              .where(F.col("child") != F.col("parent"))
              .groupBy("child", "parent").agg(F.sum("n_values").alias("n_values"), F.sum("n_rows").alias("n_rows")))
    return (shared.join(whole.select(F.col("column").alias("child"), "all_values", "all_rows"), "child")
            .join(whole.select(F.col("column").alias("parent"), (F.col("most") == 1).alias("parent_unique")), "parent")
            .select("child", "parent", (F.col("n_values") / F.col("all_values")).alias("containment"),
                    (F.col("n_rows") / F.col("all_rows")).alias("row_containment"), "parent_unique"))


def minimal_keys(rows: np.ndarray) -> list[tuple[int, ...]]:
    """The smallest sets of columns in which no two of the (different) rows are equal.

    Goes up level by level and leaves out every set that holds a key already.
    """
    width, keys = rows.shape[1], []
    codes = [np.unique(rows[:, i], return_inverse=True)[1] for i in range(width)]
    combined = {(): np.zeros(len(rows), np.int64)}
    for size in range(1, width + 1):
        last, combined = combined, {}
        for columns in combinations(range(width), size):
            if columns[:-1] in last and not any(set(key) <= set(columns) for key in keys):
                own = last[columns[:-1]] * len(rows) + codes[columns[-1]]
                distinct, own = np.unique(own, return_inverse=True)
                if len(distinct) == len(rows):
                    keys.append(columns)
                else:
                    combined[columns] = own
    return keys


def _equal_rows(rows: DataFrame, key: list[str]) -> list[tuple]:
    """Rows that are equal in ``key``: two of each group, for at most REFUTING_GROUPS groups; none if it is a key.

    Digests of the key are counted first, so that whole rows are read for few groups only.
    """
    whole = F.struct(*rows.columns)
    digest = F.xxhash64(*[F.coalesce(F.col(c), F.lit("")) for c in key], *[F.col(c).isNull() for c in key])
    twice = rows.groupBy(digest.alias("digest")).agg(F.count("*").alias("n")).where(F.col("n") > 1).limit(REFUTING_GROUPS)
    digests = [r.digest for r in twice.collect()]
    if not digests:
        return []

    def pairs(some: DataFrame) -> list[tuple]:
        groups = some.groupBy(*key).agg(F.count("*").alias("n"), F.min(whole).alias("a"), F.max(whole).alias("b"))
        return [tuple(row) for pair in groups.where(F.col("n") > 1).select("a", "b").limit(REFUTING_GROUPS).collect() for row in pair]

    # Different values may share a digest. If all did, every row decides.
    return pairs(rows.where(digest.isin(digests))) or pairs(rows)


def _table_keys(name: str, df: DataFrame) -> list[tuple[str, str, bool]]:
    columns = df.columns
    names = [f"c{i}" for i in range(len(columns))]
    # Stored by column, so that trying a key reads its own columns only.
    rows = written(df.select(*[_cell(c).alias(n) for c, n in zip(columns, names)]).distinct(), "table_rows")
    nulls = rows.agg(*[F.count_if(F.col(n).isNull()).alias(n) for n in names]).first()
    # Rows in memory can only refute a key. What they leave is tried on all rows, and rows that refute it there join them.
    known = {tuple(r) for r in rows.limit(TRIED_ROWS).collect()}
    proved: set[tuple[int, ...]] = set()
    while known:
        coded = np.array([["" if v is None else f"={v}" for v in row] for row in known], dtype=object).astype(str)
        open_keys = [key for key in minimal_keys(coded) if key not in proved]
        if not open_keys:
            break
        for key in open_keys:
            twice = _equal_rows(rows, [names[i] for i in key])
            known |= set(twice)
            if not twice:
                proved.add(key)
    found = minimal_keys(coded) if known else []
    return [(name, ",".join(columns[i] for i in key), any(nulls[i] for i in key)) for key in found]


def infer_table_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every minimal set of columns that identifies a row: table_name, key_columns, has_nulls.

    Repeated rows count as one; NULL equals NULL. ``has_nulls`` tells that a column of the set
    holds a NULL, so that it can't be declared a primary key. An empty table has no keys here.
    """
    spark = next(iter(tables.values())).sparkSession
    ensure_checkpoint_dir(spark)
    found = [row for name, df in tables.items() for row in _table_keys(name, df)]
    return spark.createDataFrame(found, "table_name string, key_columns string, has_nulls boolean")
