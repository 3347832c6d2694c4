"""Order state and order lines.

Orders arrive as versions: the row with the latest ``received_at`` is an
order's current state, and rows equal in (order_id, received_at) are exact
copies. Lines carry no id and are counted exactly as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltveil.functions import line_amount
from saltveil.session import ensure_checkpoint_dir


def latest_per_key(df: DataFrame, key, order_by) -> DataFrame:
    """One row per key: the first row in ``order_by`` order.

    ``row_number() ... = 1`` lets Spark insert a partial per-partition limit
    before the shuffle (WindowGroupLimit), so only one row per key and input
    partition crosses the network, whatever the number of versions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [order_by] if not isinstance(order_by, (list, tuple)) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_orders(orders: DataFrame) -> DataFrame:
    """Each order's latest version."""
    return latest_per_key(orders, "order_id", F.col("received_at").desc())


def current_orders_where(orders: DataFrame, cond) -> DataFrame:
    """Current orders whose current row satisfies ``cond``.

    Current state is computed only for orders having some row that
    satisfies ``cond``: the current row of a qualifying order is such a row,
    so this is exact. Filters on order_date reach the Parquet scan of the
    candidate ids, and the candidate set (broadcast when small, otherwise a
    semi-join whose order_id partitioning the window reuses) keeps the other
    orders out of the shuffle.
    """
    candidates = orders.where(cond).select("order_id").distinct()
    return current_orders(orders.join(candidates, "order_id", "left_semi")).where(cond)


def distinct_customers(customers: DataFrame, *columns: str) -> DataFrame:
    """One row per customer_id, in ``columns`` or all; repeated rows of a customer are exact copies.

    Named columns are deduplicated as they are, by hashing instead of sorting.
    """
    return customers.select(*columns).distinct() if columns else customers.dropDuplicates(["customer_id"])


def priced_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with a known product, priced: order_id, product_id, quantity, amount, ...

    The product table is a dimension; Spark broadcasts it while its scan is
    under the broadcast threshold and falls back to a shuffle join beyond.
    """
    p = products.select("product_id", F.col("name").alias("product_name"), "category", "unit_price")
    return (items.join(p, "product_id", "inner")
            .withColumn("amount", line_amount("quantity", "unit_price")))


def order_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per line whose order and product exist, with its current order.

    Current orders are checkpointed, so that Spark can split the lines of an
    order that holds very many.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    cur = current_orders(orders).select("order_id", "customer_id", "order_date", "status").checkpoint()
    lines = priced_lines(items, products)
    return (lines.join(cur, "order_id", "inner")
            .select("order_id", "product_id", "customer_id", "order_date", "status",
                    "product_name", "category", "quantity", "unit_price", "amount"))


def summed_lines(orders: DataFrame, items: DataFrame, products: DataFrame, *by: str) -> DataFrame:
    """Amount, quantity and n_lines per order and ``by`` (product columns), with the current order.

    Totals over orders can start from these rows as from single lines. Summing
    first leaves one row per order and group to join, however many lines an order has.
    """
    cur = current_orders(orders).select("order_id", "customer_id", "order_date", "status")
    sums = (priced_lines(items, products).groupBy("order_id", *by)
            .agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"), F.count("*").alias("n_lines")))
    return sums.join(cur, "order_id")


def order_values(items: DataFrame, products: DataFrame) -> DataFrame:
    """Summed line amounts per order_id, aggregated before any join with orders.

    Pre-aggregating shrinks the lines to one row per order before the
    shuffle join; the partial aggregate runs map-side. ``order_value`` is
    NULL when every amount of the order is NULL.
    """
    return (priced_lines(items, products)
            .groupBy("order_id")
            .agg(F.sum("amount").alias("order_value")))


def orders_with_value(orders: DataFrame, items: DataFrame, products: DataFrame, lines_only: bool = False) -> DataFrame:
    """Current orders with their value.

    Orders without priced lines have a NULL value, or are left out with ``lines_only``.
    """
    return current_orders(orders).join(order_values(items, products), "order_id", "inner" if lines_only else "left")


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of current orders with their (deduplicated) customers.

    Customers are checkpointed, so that Spark can split the orders of a
    customer who places very many.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    c = distinct_customers(customers, "customer_id", "name", "region").checkpoint()
    return (current_orders(orders).join(c, "customer_id", "inner")
            .select("order_id", "customer_id", "name", "region", "order_date", "status"))


def order_condition(statuses=None, start=None, end=None):
    """Exact status membership and a half-open [start, end) order date range."""
    cond = F.lit(True)
    if statuses is not None:
        cond = cond & F.col("status").isin(list(statuses))
    if start is not None:
        cond = cond & (F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("order_date") < F.lit(end).cast("date"))
    return cond


def filter_orders(orders: DataFrame, statuses=None, start=None, end=None) -> DataFrame:
    """Restrict by exact status and a half-open [start, end) order date range."""
    return orders.where(order_condition(statuses, start, end))


def order_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` that ``before`` lacks or holds differently, with ``change`` added or changed.

    Both have one row per order_id and the same columns. Putting these rows into
    ``before`` gives ``after``, as long as no order disappears.
    """
    columns = [c for c in after.columns if c != "order_id"]
    old = before.select("order_id", F.struct(*columns).alias("_old"))
    changed = F.when(F.col("_old").isNull(), F.lit("added")).when(~F.struct(*columns).eqNullSafe(F.col("_old")), F.lit("changed"))
    return (after.join(old, "order_id", "left").withColumn("change", changed).where(F.col("change").isNotNull())
            .select("order_id", "change", *columns))
