"""A small copy of the shop whose references all hold, to try masking on.

Rows are picked by a hash of their customer's id, so every run copies the same ones. Rows
that copied rows refer to come along, whoever they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.operators.common import one_row_of_counts, union_all
from saltveil.session import ensure_checkpoint_dir

#: (table, column, table it refers to); the column has the same name in both.
REFERENCES = (
    ("shop_orders", "customer_id", "shop_customers"),
    ("support_tickets", "customer_id", "shop_customers"),
    ("support_tickets", "order_id", "shop_orders"),
    ("shop_order_items", "order_id", "shop_orders"),
    ("shop_order_items", "product_id", "shop_products"),
    ("ticket_changes", "ticket_id", "support_tickets"),
)


class LostReferenceError(RuntimeError):
    """A row of the written copy refers to a row that was left behind."""


def picked(key: str, digits: str = "0") -> Column:
    """Whether the SHA-256 of a key's decimal text starts with one of these hex digits (each one key in 16)."""
    return F.substring(F.sha2(F.col(key).cast("string"), 256), 1, 1).isin(list(digits))


def lost_references(tables: dict[str, DataFrame], copies: dict[str, DataFrame]) -> dict[str, int]:
    """Per reference, the distinct values that find their row in ``tables`` but not in ``copies``."""
    return one_row_of_counts({
        f"{child} {key}": copies[child].select(key).distinct().join(copies[parent], key, "left_anti")
        .join(tables[parent], key, "left_semi").agg(F.count("*"))
        for child, key, parent in REFERENCES}).first().asDict()


def copy_for_rehearsal(spark: SparkSession, tables: dict[str, DataFrame], out: str, digits: str = "0") -> dict[str, DataFrame]:
    """Write a part of each shop table below ``out``, a new folder, and return the copies.

    Copied are the orders and tickets of picked customers, and those without a customer that
    are picked by their own id; the orders that copied tickets refer to; the customers who are
    picked or whom copied rows refer to; the lines and changes of what is copied; and all
    products. Rows keep their columns, values and repeats; all versions of an order go together.
    Raises LostReferenceError if a reference that held in ``tables`` does not hold in the copy.
    """
    ensure_checkpoint_dir(spark)
    copies = {}

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.select(*tables[name].columns).write.parquet(f"{out}/{name}")
        copies[name] = spark.read.schema(tables[name].schema).parquet(f"{out}/{name}")
        return copies[name]

    def own(name: str, key: str) -> DataFrame:
        return tables[name].where(F.when(F.col("customer_id").isNull(), picked(key, digits)).otherwise(picked("customer_id", digits)))

    def ids(*parts: DataFrame) -> DataFrame:
        # Stored, so that Spark can split the rows of an id that very many rows carry.
        return union_all(parts).dropna().distinct().checkpoint()

    tickets = write("support_tickets", own("support_tickets", "ticket_id"))
    order_ids = ids(own("shop_orders", "order_id").select("order_id"), tickets.select("order_id"))
    orders = write("shop_orders", tables["shop_orders"].join(order_ids, "order_id", "left_semi"))
    customers = tables["shop_customers"]
    customer_ids = ids(customers.where(picked("customer_id", digits)).select("customer_id"),
                       orders.select("customer_id"), tickets.select("customer_id"))
    write("shop_customers", customers.join(customer_ids, "customer_id", "left_semi"))
    write("shop_order_items", tables["shop_order_items"].join(order_ids, "order_id", "left_semi"))
    write("ticket_changes", tables["ticket_changes"].join(tickets.select("ticket_id"), "ticket_id", "left_semi"))
    write("shop_products", tables["shop_products"])
    if lost := {reference: n for reference, n in lost_references(tables, copies).items() if n}:
        raise LostReferenceError(f"references lost in {out}: {lost}")
    return copies


def copied_rows(tables: dict[str, DataFrame], copies: dict[str, DataFrame]) -> DataFrame:
    """table_name, n_rows of the table and n_copied of its copy."""
    return union_all([
        one_row_of_counts({"n_rows": tables[name].agg(F.count("*")), "n_copied": copies[name].agg(F.count("*"))})
        .select(F.lit(name).alias("table_name"), "n_rows", "n_copied") for name in copies])
