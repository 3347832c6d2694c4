"""Top-k, previews and consecutive numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltveil.session import ensure_checkpoint_dir


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows in ``order``.

    ``orderBy`` directly followed by ``limit`` plans as TakeOrderedAndProject:
    each task keeps its own k best rows and only those reach the final merge,
    so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int, *order) -> DataFrame:
    """A few rows, in a unique order so the same rows come back every time."""
    return top_k(df, n, *order)


def assign_consecutive(df: DataFrame, order, id_col: str, start: int = 1,
                       num_partitions: int | None = None) -> DataFrame:
    """Number rows start, start+1, ... without gaps in a total order.

    Distributed: rows are range-partitioned on the order keys and the result
    is checkpointed, so both passes below see the same partitions (range
    bounds are sampled, so recomputing could move rows). Within a partition,
    ``monotonically_increasing_id`` counts rows after a local sort; each
    partition's offset is the number of rows in earlier partitions, from a
    table with one row per partition. ``order`` must be unique per row.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = list(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).checkpoint(eager=True)
    local = (ranged.sortWithinPartitions(*order)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id()
                         - F.shiftleft(F.col("_part").cast("long"), 33)))
    sizes = ranged.groupBy(F.spark_partition_id().alias("_part")).count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so broadcasting is safe.
    offsets = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.col("_offset") + F.col("_local") + F.lit(start))
            .drop("_part", "_local", "_offset"))


def previous_in_key(df: DataFrame, key: str, order, carry, num_partitions: int | None = None) -> DataFrame:
    """Each row with ``_has_prev`` and ``_prev_<c>`` for ``c`` in ``carry``: the
    values of the previous row of the same key in ``order``.

    A key may hold any share of the rows: rows are range-partitioned on
    (key, order), so one key's rows spread over several partitions instead of
    one task. Inside a partition a window gives each row its predecessor;
    each partition's first row takes the last row of the nearest earlier
    non-empty partition, from a table with one row per partition. The
    range-partitioned rows are checkpointed so both uses see the same
    partitions. ``order`` must make rows of a key unique.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = [order] if isinstance(order, str) else list(order)
    carry = [carry] if isinstance(carry, str) else list(carry)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, key, *order).checkpoint(eager=True)
              .withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part").orderBy(key, *order)
    inner = ranged.withColumn("_pos", F.row_number().over(w))
    for c in [key] + carry:
        inner = inner.withColumn(f"_in_{c}", F.lag(c).over(w))
    # One row per non-empty partition: its last row, then the previous partition's last row.
    last = ranged.groupBy("_part").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in [key] + carry]), F.struct(key, *order)).alias("_last"))
    by_part = Window.orderBy("_part")
    edges = last.select("_part", F.lag("_last").over(by_part).alias("_edge"))
    out = inner.join(F.broadcast(edges), "_part", "left")
    first = F.col("_pos") == 1
    prev_key = F.when(first, F.col("_edge")[key]).otherwise(F.col(f"_in_{key}"))
    out = out.withColumn("_has_prev", prev_key.isNotNull() & (prev_key == F.col(key)))
    for c in carry:
        out = out.withColumn(f"_prev_{c}", F.when(first, F.col("_edge")[c]).otherwise(F.col(f"_in_{c}")))
    return out.drop("_part", "_pos", "_edge", *[f"_in_{c}" for c in [key] + carry])
