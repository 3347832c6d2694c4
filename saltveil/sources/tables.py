"""Reading the shop's tables from a folder of Parquet tables.

A *table folder* holds one Parquet table per name (``<dir>/<name>.parquet``).
Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


RAW_SHOP_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


class Shop:
    """Lazy handles on one folder's tables, by role."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("shop_order_items")

    @property
    def salts(self) -> DataFrame:
        return self.table("salt_keys")

    @property
    def feed(self) -> DataFrame:
        return self.table("signup_feed")

    @property
    def tickets(self) -> DataFrame:
        return self.table("support_tickets")

    @property
    def policies(self) -> DataFrame:
        return self.table("column_policies")


def _widest(source: T.DataType, target: T.DataType) -> T.DataType:
    """The type in which a value is compared before and after its cast."""
    if isinstance(source, T.StringType):
        if isinstance(target, (T.DecimalType, T.IntegralType)):
            return T.DecimalType(38, 18)
        if isinstance(target, T.DateType):
            return T.TimestampType()
        return target
    return source


def conform_strict(df: DataFrame, schema: T.StructType, table_name: str = "table") -> DataFrame:
    """Check that every value fits its declared type before returning any row.

    A value fits when it casts without loss (``1.5`` as text is 1.50 exactly,
    ``1.239`` is not) and a required value is not NULL. The check is one aggregate
    pass; only when it finds nothing is the conformed DataFrame returned.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table_name}: declared columns missing: {missing}")
    checks = []
    for f in schema.fields:
        src = df.schema[f.name].dataType
        if src == f.dataType and f.nullable:
            continue
        c = F.col(f.name)
        cast = c.try_cast(f.dataType)
        wide = _widest(src, f.dataType)
        lossy = c.isNotNull() & (cast.isNull() | ~cast.cast(wide).eqNullSafe(c.try_cast(wide)))
        bad = lossy if f.nullable else (c.isNull() | lossy)
        checks.append(F.count_if(bad).alias(f.name))
    found = df.agg(*checks).first().asDict() if checks else {}
    bad_cols = {k: v for k, v in found.items() if v}
    if bad_cols:
        raise ValueError(f"{table_name}: values that do not fit the declared schema: {bad_cols}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table and conform it to ``schema``, failing on any value
    that does not fit before a row is returned (see ``conform_strict``)."""
    return conform_strict(spark.read.parquet(path), schema, path)
