"""Loading the raw shop tables under their declared schemas and constraints.

The source database refuses a bad row at write time. Here every raw row is
either loaded, rejected into a quarantine with its reason, or collapsed
into another row (exact repeats, earlier order versions, split order
lines), so ``rows_read = rows_loaded + rows_rejected + rows_collapsed``.
Foreign keys are checked against the *accepted* parents, read back from
the loaded tables, so a line of a rejected order is rejected too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saltveil.operators.common import union_all
from saltveil.operators.orders import current_orders
from saltveil.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from saltveil.sources.sinks import current_version, new_version, promote
from saltveil.session import ensure_checkpoint_dir, sized_shuffles
from saltveil.sources.tables import conform_strict


def loaded_table(spark: SparkSession, out_root: str, name: str, quarantine: bool = False) -> DataFrame:
    """The accepted rows of a table of the latest completed load, or its rejected rows.

    Rejected rows have a ``reason``, and ``copies`` if equal ones were rejected together.
    """
    run = current_version(spark, out_root)
    if run is None:
        raise FileNotFoundError(f"no completed load under {out_root}")
    return _side(spark, f"{run}/{name}", accepted=not quarantine)


def _side(spark: SparkSession, path: str, accepted: bool) -> DataFrame:
    rows = spark.read.parquet(path).where(F.col("accepted") == int(accepted)).drop("accepted")
    return rows.drop("reason", "copies") if accepted else rows


def _typed(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """The declared columns in their declared types; NULLs are left to the row checks."""
    return conform_strict(df, T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields]), table)


def _required_reason(columns) -> Column:
    """The first required column that is NULL, as a rejection reason."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in columns])


def _write(df: DataFrame, reason: Column, path: str) -> DataFrame:
    """Write all rows once, parted into accepted and rejected ones; return the accepted."""
    rows = (df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull().cast("int"))
            .select([c for c in dict.fromkeys([*df.columns, "reason", "accepted"]) if not c.startswith("_")]))
    rows.write.partitionBy("accepted").parquet(path)
    # A file without rows keeps the columns of an empty table.
    rows.drop("accepted").limit(0).write.mode("append").parquet(f"{path}/accepted=1")
    return _side(df.sparkSession, path, accepted=True)


def _flag_missing(df: DataFrame, col: str, parent: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true when the non-NULL ``col`` matches no parent key.

    Parent keys are checkpointed, so that Spark can split the rows of a hot key, or
    of NULL, over several tasks.
    """
    keys = parent.select(col).distinct().withColumn("_known", F.lit(True)).checkpoint()
    return (df.join(keys, col, "left")
            .withColumn(flag, F.col(col).isNotNull() & F.col("_known").isNull())
            .drop("_known"))


def _load(raw: dict[str, DataFrame], run: str) -> None:
    """Write the accepted and rejected rows of all four tables below ``run``."""
    # Customers: exact repeats collapse; differing rows of one id are all rejected.
    cust = _typed(raw["shop_customers"], CUSTOMERS, "shop_customers").distinct()
    conflicts = (cust.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_versions"))
                 .where(F.col("_versions") > 1).select("customer_id", F.lit(True).alias("_conflict")))
    cust = cust.join(conflicts, "customer_id", "left")
    reason = F.coalesce(_required_reason([c for c in CUSTOMERS.fieldNames() if c != "phone"]),
                        F.when(F.col("_conflict"), F.lit("conflicting rows for customer_id")))
    customers = _write(cust, reason, f"{run}/shop_customers")

    # Products: required columns only.
    products = _write(_typed(raw["shop_products"], PRODUCTS, "shop_products"),
                      _required_reason(PRODUCTS.fieldNames()), f"{run}/shop_products")

    # Orders: the current version of each order, then required columns and customer.
    orders = current_orders(_typed(raw["shop_orders"], ORDERS, "shop_orders"))
    orders = _flag_missing(orders, "customer_id", customers, "_no_customer")
    reason = F.coalesce(_required_reason([c for c in ORDERS.fieldNames() if c != "notes"]),
                        F.when(F.col("_no_customer"), F.lit("unknown customer_id")))
    accepted = _write(orders, reason, f"{run}/shop_orders")

    # Lines: required columns, order and product; then accepted lines of one key merge.
    items = _typed(raw["shop_order_items"], ORDER_ITEMS, "shop_order_items")
    items = _flag_missing(items, "order_id", accepted, "_no_order")
    items = _flag_missing(items, "product_id", products, "_no_product")
    reason = F.coalesce(_required_reason(ORDER_ITEMS.fieldNames()),
                        F.when(F.col("_no_order"), F.lit("unknown order_id")),
                        F.when(F.col("_no_product"), F.lit("unknown product_id")))
    # Equal rejected lines stay apart from others by their quantity, and are counted.
    own = F.when(F.col("reason").isNotNull(), F.col("quantity"))
    merged = (items.withColumn("reason", reason).groupBy("order_id", "product_id", "reason", own.alias("_own"))
              .agg(F.when(F.col("reason").isNull(), F.sum("quantity")).otherwise(F.col("_own")).cast("int").alias("quantity"),
                   F.count("*").alias("copies"))
              .select("order_id", "product_id", "quantity", "reason", "copies"))
    _write(merged, F.col("reason"), f"{run}/shop_order_items")


def load_shop_tables(spark: SparkSession, raw: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Load customers, products, orders and lines into ``out_root``.

    Each run writes every table once into a new version folder, parted into
    accepted and rejected rows, and promotes it when all four are written. So a
    rerun replaces the loaded tables (readers follow ``loaded_table``) and never
    appends to them. A value that does not fit its declared type fails the load.
    Returns one row of counts per table: table_name, rows_read, rows_loaded,
    rows_rejected, rows_collapsed.
    """
    ensure_checkpoint_dir(spark)
    run = new_version(out_root)
    with sized_shuffles(spark, max(df.count() for df in raw.values())):
        _load(raw, run)
    promote(spark, out_root, run, "loaded")
    return union_all([_counts(raw[table], f"{run}/{table}", table)
                      for table in ("shop_customers", "shop_products", "shop_orders", "shop_order_items")])


def _counts(raw: DataFrame, path: str, table: str) -> DataFrame:
    written = raw.sparkSession.read.parquet(path)
    copies = F.col("copies") if "copies" in written.columns else F.lit(1)
    sides = written.select(F.lit(0).alias("read"), F.col("accepted").alias("loaded"),
                           F.when(F.col("accepted") == 0, copies).otherwise(0).alias("rejected"))
    read = raw.agg(F.count(F.lit(1)).alias("read")).select("read", F.lit(0).alias("loaded"), F.lit(0).alias("rejected"))
    total = union_all([sides, read]).agg(*[F.sum(c).cast("bigint").alias(f"rows_{c}") for c in ("read", "loaded", "rejected")])
    return total.select(F.lit(table).alias("table_name"), "rows_read", "rows_loaded", "rows_rejected",
                        (F.col("rows_read") - F.col("rows_loaded") - F.col("rows_rejected")).alias("rows_collapsed"))
