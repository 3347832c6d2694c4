"""Masking: salted pseudonyms, text reduced to a length, explicit allow-lists.

A masking policy names, per raw table and column, one action:

- ``keep``: publish the column unchanged;
- ``hash``: publish ``<column>_hash``, the SHA-256 of the value followed by
  the salt of the entity named in ``salt_key`` (entity-scoped, so two
  customers sharing an email get different pseudonyms);
- ``length``: publish ``<column>_len``, the length in code points;
- ``drop``: withhold the column.

A raw column without a policy row is withheld too: curated schemas are
closed, so a column added later can never leak by default. A policy column
missing from the raw table is fatal.

Pseudonymous is not anonymous: kept columns such as region and signup date
stay in the clear (see ``saltveil.operators.privacy``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.functions import code_points, salted_sha256
from saltveil.operators.orders import current_orders, distinct_customers

KEEP, HASH, LENGTH, DROP = "keep", "hash", "length", "drop"


class PolicyError(ValueError):
    """A policy names a column the raw table lacks, or an unknown action."""


@dataclass(frozen=True)
class ColumnRule:
    column: str
    action: str
    ordinal: int | None = None
    salt_key: str | None = None

    @property
    def output_name(self) -> str:
        if self.action == HASH:
            return f"{self.column}_hash"
        if self.action == LENGTH:
            return f"{self.column}_len"
        return self.column


def rules_for(policies: DataFrame, table_name: str) -> list[ColumnRule]:
    """The policy rows of one table, in output order.

    The policy table is a small, fixed configuration table (one row per
    table and column), so bringing one table's rules to the driver to
    compile a projection is bounded by that table's column count.
    """
    rows = (policies.where(F.col("table_name") == table_name)
            .select("column_name", "action", "ordinal", "salt_key")
            .distinct()
            .collect())
    rules = [ColumnRule(r.column_name, r.action, r.ordinal, r.salt_key) for r in rows]
    for r in rules:
        if r.action not in (KEEP, HASH, LENGTH, DROP):
            raise PolicyError(f"{table_name}.{r.column}: unknown action {r.action!r}")
        if r.action != DROP and r.ordinal is None:
            raise PolicyError(f"{table_name}.{r.column}: a published column needs an ordinal")
    published = sorted((r for r in rules if r.action != DROP), key=lambda r: (r.ordinal, r.column))
    return published + [r for r in rules if r.action == DROP]


def missing_columns(df: DataFrame, rules: list[ColumnRule]) -> list[str]:
    have = set(df.columns)
    return [r.column for r in rules if r.column not in have]


def apply_policy(df: DataFrame, rules: list[ColumnRule], vault: DataFrame | None = None,
                 table_name: str = "table") -> DataFrame:
    """Compile keep / hash / length rules into one ``select`` over ``df``.

    Hash rules join the vault once per distinct salt key (inner join: a row
    whose entity has no salt is left out rather than hashed without one).
    Fails when a policy column is missing from ``df``.
    """
    missing = missing_columns(df, rules)
    if missing:
        raise PolicyError(f"{table_name}: policy columns missing from the raw table: {missing}")
    published = [r for r in rules if r.action != DROP]
    salt_keys = sorted({r.salt_key for r in published if r.action == HASH})
    joined = df
    for i, key in enumerate(salt_keys):
        if not key or key not in df.columns:
            raise PolicyError(f"{table_name}: salt key {key!r} is not a column of the raw table")
        if vault is None:
            raise PolicyError(f"{table_name}: a hash rule needs a salt vault")
        v = vault.select(F.col("customer_id").alias(key), F.col("salt").alias(f"_salt{i}"))
        joined = joined.join(v, key, "inner")
    exprs = []
    for r in published:
        if r.action == KEEP:
            exprs.append(F.col(r.column))
        elif r.action == HASH:
            exprs.append(salted_sha256(r.column, f"_salt{salt_keys.index(r.salt_key)}").alias(r.output_name))
        else:
            exprs.append(code_points(r.column).alias(r.output_name))
    return joined.select(*exprs)


def pseudonymize(df: DataFrame, columns, vault: DataFrame, key: str = "customer_id") -> DataFrame:
    """Replace each column with ``<column>_hash`` salted by the row's entity."""
    v = vault.select(F.col("customer_id").alias(key), F.col("salt").alias("_salt"))
    out = df.join(v, key, "inner")
    for c in columns:
        out = out.withColumn(f"{c}_hash", salted_sha256(c, "_salt")).drop(c)
    return out.drop("_salt")


def lookup_pseudonym(curated_cust: DataFrame, customer_id: int, hash_col: str = "email_hash") -> DataFrame:
    """One customer's published pseudonym by key; the equality filter reaches the scans."""
    return (curated_cust.where(F.col("customer_id") == F.lit(customer_id).cast("bigint"))
            .select("customer_id", hash_col))


def join_on_pseudonym(left: DataFrame, right: DataFrame, hash_col: str = "email_hash") -> DataFrame:
    """Inner join of two separately masked tables on a pseudonym (NULLs never match).

    Both sides must have been hashed with the same vault; with different
    vaults no pseudonym is shared and the join is empty.
    """
    return (left.where(F.col(hash_col).isNotNull())
            .join(right.where(F.col(hash_col).isNotNull()), hash_col, "inner"))


def text_to_length(df: DataFrame, columns) -> DataFrame:
    """Replace free text with ``<column>_len`` in code points."""
    out = df
    for c in columns:
        out = out.withColumn(f"{c}_len", code_points(c)).drop(c)
    return out


def allow_list(df: DataFrame, columns) -> DataFrame:
    """Exactly these columns, in this order; never ``*``."""
    return df.select(*columns)


# The shop's default curated layer, as published columns per raw table.
CURATED_CUSTOMER_RULES = [
    ColumnRule("customer_id", KEEP, 1), ColumnRule("region", KEEP, 2),
    ColumnRule("signup_date", KEEP, 3), ColumnRule("email", HASH, 4, "customer_id"),
]
CURATED_ORDER_RULES = [
    ColumnRule("order_id", KEEP, 1), ColumnRule("customer_id", KEEP, 2),
    ColumnRule("order_date", KEEP, 3), ColumnRule("status", KEEP, 4),
    ColumnRule("notes", LENGTH, 5),
]
CURATED_ITEM_COLUMNS = ("order_id", "product_id", "quantity")
CURATED_PRODUCT_COLUMNS = ("product_id", "name", "category", "unit_price")


def curated_customers(customers: DataFrame, vault: DataFrame,
                      rules: list[ColumnRule] | None = None) -> DataFrame:
    """Salted customers, one row per customer_id, name, email and phone withheld."""
    return apply_policy(distinct_customers(customers), rules or CURATED_CUSTOMER_RULES, vault,
                        "shop_customers")


def curated_orders(orders: DataFrame, rules: list[ColumnRule] | None = None) -> DataFrame:
    """Current orders with notes reduced to a length."""
    return apply_policy(current_orders(orders), rules or CURATED_ORDER_RULES, None, "shop_orders")


def curated_order_items(items: DataFrame) -> DataFrame:
    return allow_list(items, CURATED_ITEM_COLUMNS)


def curated_products(products: DataFrame) -> DataFrame:
    return allow_list(products, CURATED_PRODUCT_COLUMNS)


def curated_tickets(tickets: DataFrame, vault: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """Tickets masked by their stored policy; guests and unsalted customers drop out."""
    return apply_policy(tickets, rules, vault, "support_tickets")


def prepare_for_policy(table_name: str, df: DataFrame) -> DataFrame:
    """Reduce a raw table to the rows its curated copy is built from.

    Customers collapse exact repeats; orders keep their current version;
    other tables are published row for row.
    """
    if table_name == "shop_customers":
        return distinct_customers(df)
    if table_name == "shop_orders":
        return current_orders(df)
    return df
