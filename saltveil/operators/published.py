"""What a published curated layer offers its readers: its versions, its answers and its audits.

Everything here reads published files. Analysts' questions need neither raw tables nor
salts; only an audit is given the raw values that must not appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltveil.operators import audit as V
from saltveil.operators.analytics import REVENUE
from saltveil.operators.common import one_row_of_counts, union_all
from saltveil.operators.orders import order_values, priced_lines
from saltveil.operators.ranking import top_k
from saltveil.sources.sinks import current_version, version_log

#: Stored in each version: its tables, with their row counts and columns.
CONTENTS = "_contents"


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the current version, by raw table name."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    names = [r.table_name for r in spark.read.parquet(f"{version}/{CONTENTS}").select("table_name").collect()]
    return {name: spark.read.parquet(f"{version}/{name}") for name in names}


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """version, table_name, n_rows, published_at, replaced_at of everything that was ever published."""
    # One row per publication.
    order = Window.orderBy("promoted_at")
    log = version_log(spark, root).select(
        F.col("version_path"), F.row_number().over(order).cast("bigint").alias("version"),
        F.col("promoted_at").alias("published_at"), F.lead("promoted_at").over(order).alias("replaced_at"))
    contents = spark.read.parquet(f"{root}/versions/*/{CONTENTS}")
    return contents.join(log, "version_path").select("version", "table_name", "n_rows", "published_at", "replaced_at")


def _places(df: DataFrame, question: str, answer: Column, value: Column, k: int, tie: Column) -> DataFrame:
    """The ``k`` highest values as rows of a report; ``df`` is cut before it is numbered."""
    best = top_k(df.where(value.isNotNull()), k, value.desc(), tie.asc())
    place = F.row_number().over(Window.orderBy(value.desc(), tie.asc()))
    return best.select(F.lit(question).alias("question"), place.alias("place"),
                       answer.cast("string").alias("answer"), value.cast(REVENUE).alias("value"))


def layer_report(tables: dict[str, DataFrame], month: str = "2025-05-01", k: int = 5) -> DataFrame:
    """question, place, answer, value: the usual order questions, from published tables alone."""
    orders, items, products = (tables[f"shop_{t}"] for t in ("orders", "order_items", "products"))
    valued = orders.join(order_values(items, products), "order_id", "left")
    first = F.lit(month).cast("date")
    in_month = valued.where((F.col("order_date") >= first) & (F.col("order_date") < F.add_months(first, 1)))
    totals = in_month.agg(F.count("*").cast(REVENUE).alias("orders_in_may"), F.sum("order_value").cast(REVENUE).alias("order_value_in_may"))
    single = totals.unpivot([], totals.columns, "question", "value").select(
        "question", F.lit(1).alias("place"), F.lit(None).cast("string").alias("answer"), "value")

    by_category = priced_lines(items, products).groupBy("order_id", "category").agg(F.sum("amount").alias("amount"))
    completed = orders.where(F.col("status") == "completed").select("order_id")
    categories = by_category.join(completed, "order_id").groupBy("category").agg(F.sum("amount").alias("revenue"))

    per_customer = valued.groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("order_value").alias("revenue"))
    customers = per_customer.join(tables["shop_customers"].select("customer_id"), "customer_id", "left_semi")
    name, number = F.col("category"), F.col("customer_id")
    return union_all([
        single,
        _places(categories, "top_category", name, F.col("revenue"), 1, name),
        _places(customers, "top_customers_by_orders", number, F.col("orders"), k, number),
        _places(customers, "top_customers_by_revenue", number, F.col("revenue"), k, number),
    ])


def audit_published(tables: dict[str, DataFrame], before: DataFrame, now: DataFrame, secret: list[DataFrame]) -> DataFrame:
    """check_name, passed, n_findings for a version that is already live.

    ``before`` are the customers it was made from and ``now`` those of today: published
    customers whose email changed since are stale, and customers it lacks are missing.
    ``secret`` holds one-column tables of values that no published cell may equal.
    """
    spark = before.sparkSession
    published = tables["shop_customers"].select("customer_id").distinct()
    hashes = [(t, c) for t, df in tables.items() for c in df.columns if c.endswith("_hash")]
    # All values together, so that a cell equal to several of them counts once.
    values = union_all([df.toDF("value") for df in secret])
    emails = (before.select("customer_id", F.col("email").alias("old")).distinct()
              .join(now.select("customer_id", F.col("email").alias("new")).distinct(), "customer_id"))
    forbidden = V.forbidden_columns(spark, tables).select(
        F.coalesce(F.size(F.split("raw_cols", ",")), F.lit(0)).alias("n"))
    findings = {
        "forbidden_columns": forbidden,
        "hash_format": V.hash_format(tables, hashes).agg(F.sum("n_bad")),
        "raw_value_leaks": V.raw_value_leaks(tables, {"any": values}).agg(F.sum("n_cells")),
        "stale_pseudonyms": emails.where(~F.col("old").eqNullSafe(F.col("new"))).select("customer_id").distinct()
        .join(published, "customer_id", "left_semi").agg(F.count("*")),
        "missing_customers": now.select("customer_id").where("customer_id IS NOT NULL").distinct()
        .join(published, "customer_id", "left_anti").agg(F.count("*")),
        "pseudonym_consistency": V.pseudonym_consistency(tables["shop_customers"], tables["support_tickets"]).select("n_mismatched"),
    }
    counts = one_row_of_counts(findings)
    report = counts.unpivot([], counts.columns, "check_name", "n_findings")
    # Customers may share an email, so differing pseudonyms only inform.
    passed = (F.col("check_name") == "pseudonym_consistency") | (F.col("n_findings") == 0)
    return report.select("check_name", passed.alias("passed"), "n_findings")
