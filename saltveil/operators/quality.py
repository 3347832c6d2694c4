"""Constraint checks as DataFrames, plus profiling of tables and their relations.

Parquet enforces no NOT NULL, primary or foreign key. Each check returns
the violations instead of refusing a write, and the caller decides whether
to fail. Checks report keys and counts, never the values of other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saltveil.functions import ACCEPTED_STATUSES, utc_date
from saltveil.operators.common import union_all
from saltveil.operators.orders import current_orders
from saltveil.operators.ranking import previous_in_key


def null_counts(df: DataFrame, table_name: str, columns) -> DataFrame:
    """table_name, column_name, null_rows for each listed column, zeros included.

    One aggregate pass over the table, then the counts are unpivoted.
    """
    columns = list(columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot([], columns, "column_name", "null_rows")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("null_rows").cast("bigint").alias("null_rows"))


def repeated_keys(df: DataFrame, key, include_null_parts: bool = False) -> DataFrame:
    """Key groups with two or more rows (or, optionally, a NULL part): key..., n_rows."""
    keys = [key] if isinstance(key, str) else list(key)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    cond = F.col("n_rows") > 1
    if include_null_parts:
        for k in keys:
            cond = cond | F.col(k).isNull()
    return grouped.where(cond)


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key; NULL is not an orphan."""
    parent_keys = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull())
    return child.where(F.col(child_key).isNotNull()).join(parent_keys, child_key, "left_anti")


def orphan_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, product_id) pairs of lines lacking their order, product or both.

    Lines are counted per pair first, so each join sees one row per pair.
    """
    pairs = items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n_rows"))
    known_orders = orders.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_has_product", F.lit(True))
    flagged = (pairs.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
               .withColumn("_no_order", F.col("order_id").isNotNull() & F.col("_has_order").isNull())
               .withColumn("_no_product", F.col("product_id").isNotNull() & F.col("_has_product").isNull()))
    missing = (F.when(F.col("_no_order") & F.col("_no_product"), "both")
               .when(F.col("_no_order"), "order").otherwise("product"))
    return (flagged.where(F.col("_no_order") | F.col("_no_product"))
            .select("order_id", "product_id", missing.alias("missing"), "n_rows"))


def unexpected_values(df: DataFrame, column: str, accepted=ACCEPTED_STATUSES) -> DataFrame:
    """Values outside the accepted set (exact comparison, NULL included) with counts."""
    bad = F.col(column).isNull() | ~F.col(column).isin(list(accepted))
    return df.where(bad).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    line_orders = items.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (current_orders(orders).join(line_orders, "order_id", "left_anti")
            .select("order_id", "customer_id", "order_date", "status"))


def late_arrivals(orders: DataFrame) -> DataFrame:
    """Rows and orders per whole-day delay from order_date to the UTC arrival date."""
    delay = F.datediff(utc_date("received_at"), F.col("order_date")).cast("int")
    return (orders.groupBy(delay.alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_id").alias("n_orders")))


def status_transitions(orders: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) between successive distinct versions.

    Exact repeats are removed first, and only orders with two or more
    versions go further (counted per order with a map-side partial
    aggregate). Successive versions are then paired by ``previous_in_key``,
    which spreads even an order holding a large share of all versions over
    several tasks.
    """
    versions = orders.select("order_id", "received_at", "status").distinct()
    multi = (versions.groupBy("order_id").agg(F.count(F.lit(1)).alias("_versions"))
             .where(F.col("_versions") > 1).select("order_id"))
    paired = previous_in_key(versions.join(multi, "order_id", "left_semi"), "order_id",
                             ["received_at"], ["status"])
    steps = paired.where(F.col("_has_prev"))
    return (steps.groupBy(F.col("_prev_status").alias("from_status"), F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("n_transitions"), F.count_distinct("order_id").alias("n_orders")))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, data_type, n_rows, n_nulls, n_distinct per column.

    Every column is grouped on its own, so no row is repeated per column, and
    strings are told apart by their SHA-256, so no long text is shuffled.
    """
    parts = []
    for name, df in tables.items():
        for f in df.schema.fields:
            column = F.col(f"`{f.name}`")
            value = F.unhex(F.sha2(column.cast("binary"), 256)) if f.dataType == T.StringType() else column
            counts = df.select(value.alias("v")).groupBy("v").agg(F.count("*").alias("n"))
            parts.append(counts.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("n_nulls"),
                F.count("v").alias("n_distinct"),
            ).select(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), "n_rows", "n_nulls", "n_distinct"))
    return union_all(parts)


def containment(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                child_name: str, parent_name: str) -> DataFrame:
    """One row: share of distinct non-NULL child values found in the parent, and parent uniqueness.

    Distinct child values and per-value parent counts meet in one full outer
    join; a single aggregate then yields both figures.
    """
    child_vals = (child.select(F.col(child_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
                  .withColumn("_child", F.lit(True)))
    parent_counts = (parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull())
                     .groupBy("_v").agg(F.count(F.lit(1)).alias("_n")))
    stats = (child_vals.join(parent_counts, "_v", "full")
             .agg(F.count_if(F.col("_child")).alias("_children"),
                  F.count_if(F.col("_child") & F.col("_n").isNotNull()).alias("_hits"),
                  F.coalesce(F.max("_n"), F.lit(0)).alias("_max_n")))
    ratio = F.when(F.col("_children") > 0, F.col("_hits").cast("double") / F.col("_children").cast("double"))
    return stats.select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
                        ratio.alias("containment"), (F.col("_max_n") <= 1).alias("parent_unique"))


def discover_relationships(tables: dict[str, DataFrame], candidates) -> DataFrame:
    """Containment of each candidate child column in its parent column.

    ``candidates`` lists ((child_table, child_col), (parent_table, parent_col)).
    """
    parts = [containment(tables[ct], cc, tables[pt], pc, f"{ct}.{cc}", f"{pt}.{pc}")
             for (ct, cc), (pt, pc) in candidates]
    return union_all(parts)


def schema_catalog(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, position for the live schemas (metadata only)."""
    rows = [(name, f.name, i + 1) for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("position", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def check_drift(spark, policies: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Policy columns the raw table lacks ('missing') and raw columns without a
    policy row ('unlisted', with their non-NULL value count).

    Only tables named in the policy are compared; names compare exactly.
    """
    policy_cols = policies.select("table_name", "column_name").distinct()
    named = [r.table_name for r in policy_cols.select("table_name").distinct().collect()]
    live = schema_catalog(spark, {n: tables[n] for n in named if n in tables})
    missing = (policy_cols.join(live, ["table_name", "column_name"], "left_anti")
               .select("table_name", "column_name", F.lit("missing").alias("issue"),
                       F.lit(None).cast("bigint").alias("n_values")))
    unlisted = live.join(policy_cols, ["table_name", "column_name"], "left_anti").collect()
    by_table: dict[str, list[str]] = {}
    for r in unlisted:
        by_table.setdefault(r.table_name, []).append(r.column_name)
    parts = [missing]
    for name, cols in by_table.items():
        # One pass per table counts the values of all its unlisted columns.
        wide = tables[name].agg(*[F.count(F.col(c)).alias(c) for c in cols])
        parts.append(wide.unpivot([], cols, "column_name", "n_values")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.lit("unlisted").alias("issue"), F.col("n_values").cast("bigint")))
    return union_all(parts)
