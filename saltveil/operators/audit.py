"""Audits of a curated layer: names and counts only, never offending values.

- forbidden raw columns present in curated output;
- pseudonyms that are not 64 lower-case hex characters;
- a customer carrying different pseudonyms in two masked tables;
- curated cells equal to a raw personal value or a salt (exact, and a
  fingerprint variant for very large outputs that may over-count, never
  under-count);
- customers that have no salt and would silently vanish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saltveil.functions import ascii_lower, is_lower_hex, month_start, utc_date
from saltveil.operators.common import one_row_of_counts, union_all
from saltveil.session import ensure_checkpoint_dir

# Raw personal columns that must never appear in curated output, as
# (raw table, column).
FORBIDDEN_COLUMNS = (
    ("shop_customers", "name"),
    ("shop_customers", "email"),
    ("shop_customers", "phone"),
    ("shop_orders", "notes"),
    ("support_tickets", "email"),
    ("support_tickets", "body"),
    ("support_tickets", "subject"),
)


def forbidden_columns(spark: SparkSession, curated: dict[str, DataFrame],
                      forbidden=FORBIDDEN_COLUMNS) -> DataFrame:
    """One row, raw_cols: forbidden ``table.column`` names present, sorted and
    comma-joined; NULL when clean. Works on the curated schemas."""
    present = [(t, c) for t, df in curated.items() for c in df.columns]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType())])
    live = spark.createDataFrame(present, schema)
    banned = spark.createDataFrame(list(forbidden), schema)
    hits = live.join(banned, ["table_name", "column_name"], "left_semi")
    names = F.concat(F.col("table_name"), F.lit("."), F.col("column_name"))
    return hits.agg(F.array_join(F.array_sort(F.collect_list(names)), ",").alias("raw_cols")).select(
        F.when(F.col("raw_cols") != "", F.col("raw_cols")).alias("raw_cols"))


def hash_format(curated: dict[str, DataFrame], hash_columns) -> DataFrame:
    """Per (table, hash column): rows and non-NULL values not 64 lower-case hex."""
    parts = []
    for table, column in hash_columns:
        c = F.col(column)
        parts.append(curated[table].agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(c.isNotNull() & ~is_lower_hex(c, 64)).alias("n_bad"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col("n_rows").cast("bigint"), F.col("n_bad").cast("bigint")))
    return union_all(parts)


def pseudonym_consistency(left: DataFrame, right: DataFrame, key: str = "customer_id",
                          hash_col: str = "email_hash") -> DataFrame:
    """n_shared keys present on both sides; n_mismatched keys with at least one
    right row whose hash differs from the left one (NULL-safe)."""
    l = left.select(key, F.col(hash_col).alias("_lh")).dropDuplicates([key, "_lh"])
    per_key = (right.select(key, F.col(hash_col).alias("_rh")).where(F.col(key).isNotNull())
               .dropDuplicates([key, "_rh"])
               .join(l, key, "inner")
               .groupBy(key)
               .agg(F.max((~F.col("_lh").eqNullSafe(F.col("_rh"))).cast("int")).alias("_bad")))
    return per_key.agg(F.count(F.lit(1)).cast("bigint").alias("n_shared"),
                       F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("n_mismatched"))


def string_cells(curated: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, value, n: every non-NULL string cell, counted per value.

    Counting per (table, column, value) before any join collapses frequent
    values (a status held by a third of all orders becomes one row), so no
    hot value is shuffled row by row into one task.
    """
    parts = []
    for table, df in curated.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_c"))
        parts.append(cells.select(F.lit(table).alias("table_name"), "_c.column_name", "_c.value")
                     .where(F.col("value").isNotNull())
                     .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return union_all(parts)


def sensitive_values(sources: dict[str, DataFrame]) -> DataFrame:
    """source_column, value: distinct non-NULL values of each sensitive source.

    ``sources`` maps 'table.column' to a one-column DataFrame of values.
    """
    tagged = union_all([df.select(F.lit(name).alias("source_column"), F.col(df.columns[0]).alias("value"))
                        .where(F.col("value").isNotNull())
                        for name, df in sources.items()])
    # One deduplication over all sources: a single shuffle, partial-aggregated map-side.
    return tagged.distinct()


def raw_value_leaks(curated: dict[str, DataFrame], sources: dict[str, DataFrame]) -> DataFrame:
    """Curated string cells equal (exactly, whole) to a sensitive value.

    One row per (table_name, column_name, source_column) with n_cells > 0.
    """
    cells = string_cells(curated)
    values = sensitive_values(sources)
    return (cells.join(values, "value", "inner")
            .groupBy("table_name", "column_name", "source_column")
            .agg(F.sum("n").cast("bigint").alias("n_cells")))


def approx_raw_value_leaks(spark: SparkSession, curated: dict[str, DataFrame],
                           sources: dict[str, DataFrame]) -> DataFrame:
    """Leak counts over 64-bit fingerprints of the values.

    Cells and sensitive values are compared by ``xxhash64``: equal values
    always share a fingerprint, so a real leak is never missed; unequal
    values collide with probability about 2^-64 per pair, so over-counting
    is negligible. Fingerprints are fixed 8-byte keys, so the shuffle moves
    far less than whole strings, and cells are counted per (column,
    fingerprint) before the join. Every (curated string column, source)
    combination is reported, zeros included, with n_scanned non-NULL cells.
    """
    parts = []
    for table, df in curated.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.xxhash64(F.col(c)).alias("fp"),
                     F.col(c).isNotNull().alias("filled")) for c in cols])).alias("_c"))
        parts.append(cells.select(F.lit(table).alias("table_name"), "_c.column_name", "_c.fp", "_c.filled")
                     .where(F.col("filled"))
                     .groupBy("table_name", "column_name", "fp").agg(F.count(F.lit(1)).alias("n")))
    cells = union_all(parts)
    fps = union_all([df.select(F.lit(name).alias("source_column"), F.col(df.columns[0]).alias("_v"))
                     .where(F.col("_v").isNotNull())
                     .select("source_column", F.xxhash64("_v").alias("fp"))
                     for name, df in sources.items()]).distinct()
    scanned = cells.groupBy("table_name", "column_name").agg(F.sum("n").cast("bigint").alias("n_scanned"))
    hits = (cells.join(fps, "fp", "inner")
            .groupBy("table_name", "column_name", "source_column")
            .agg(F.sum("n").cast("bigint").alias("n_cells")))
    combos = spark.createDataFrame(
        [(t, f.name, s) for t, df in curated.items() for f in df.schema.fields
         if isinstance(f.dataType, T.StringType) for s in sources],
        "table_name string, column_name string, source_column string")
    return (combos.join(scanned, ["table_name", "column_name"], "left")
            .join(hits, ["table_name", "column_name", "source_column"], "left")
            .select("table_name", "column_name", "source_column",
                    F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
                    F.coalesce("n_scanned", F.lit(0)).cast("bigint").alias("n_scanned")))


def guessed_pseudonyms(layers: dict[str, DataFrame], known: list[DataFrame], hash_col: str = "email_hash") -> DataFrame:
    """How many published pseudonyms are the plain digest of a value that an attacker knows.

    ``known`` holds single columns of values. Each is tried as it is, without outer spaces, and
    that in lower case (A-Z). One row per layer: n_customers with a pseudonym, n_guessed.
    Pseudonyms are counted before the join, so one that many rows share meets its guess once.
    """
    value = union_all([df.select(F.col(df.columns[0]).alias("value")) for df in known]).where(F.col("value").isNotNull()).distinct()
    trimmed = F.trim("value")
    guesses = (value.select(F.explode(F.array("value", trimmed, ascii_lower(trimmed))).alias("value"))
               .select(F.sha2("value", 256).alias("hash")).distinct().withColumn("guessed", F.lit(True)))
    published = union_all([df.where(F.col(hash_col).isNotNull()).groupBy(F.lit(name).alias("layer"), F.col(hash_col).alias("hash"))
                           .agg(F.count("*").alias("n")) for name, df in layers.items()])
    totals = (published.join(guesses, "hash", "left").groupBy("layer")
              .agg(F.sum("n").alias("n_customers"), F.sum(F.when(F.col("guessed"), F.col("n"))).alias("n_guessed")))
    names = value.sparkSession.createDataFrame([(name,) for name in layers], "layer string")
    return names.join(totals, "layer", "left").select(
        "layer", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_customers", "n_guessed")])


def verification_report(forbidden: DataFrame, hashes: DataFrame, leaks: DataFrame,
                        unsalted: DataFrame, consistency: DataFrame) -> DataFrame:
    """check_name, passed, n_findings for each audit of a curated layer.

    Pseudonym consistency is informational: it always passes.
    """
    n_forbidden = forbidden.select(
        F.when(F.col("raw_cols").isNull(), 0)
        .otherwise(F.size(F.split(F.col("raw_cols"), ","))).alias("n"))
    counts = one_row_of_counts({
        "forbidden_columns": n_forbidden,
        "hash_format": hashes.agg(F.sum("n_bad")),
        "raw_value_leaks": leaks.agg(F.sum("n_cells")),
        "salt_coverage": unsalted.agg(F.count(F.lit(1))),
        "pseudonym_consistency": consistency.select("n_mismatched"),
    })
    names = ["forbidden_columns", "hash_format", "raw_value_leaks", "salt_coverage", "pseudonym_consistency"]
    report = counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).alias("n_findings")) for n in names])))
    passed = F.when(F.col("check_name") == "pseudonym_consistency", F.lit(True)).otherwise(F.col("n_findings") == 0)
    return report.select("check_name", passed.alias("passed"), F.col("n_findings").cast("bigint"))


def pseudonym_join_coverage(curated_cust: DataFrame, curated_tix: DataFrame) -> DataFrame:
    """Per ticket month and channel: tickets with a pseudonym, those joining any
    curated customer on it, those matching their own customer, and the share joined.

    Customer pseudonyms are reduced to distinct values before the join, and
    each ticket meets its own customer on customer_id, one row per ticket. Both
    are checkpointed, so that Spark can split the tickets of a busy customer.
    """
    ensure_checkpoint_dir(curated_cust.sparkSession)
    tix = curated_tix.where(F.col("email_hash").isNotNull()).select("customer_id", "opened_at", "channel",
                                                                       "email_hash")
    known = (curated_cust.where(F.col("email_hash").isNotNull()).select("email_hash").distinct()
             .withColumn("_joined", F.lit(True))).checkpoint()
    own = curated_cust.select("customer_id", F.col("email_hash").alias("_own_hash")).checkpoint()
    flagged = tix.join(known, "email_hash", "left").join(own, "customer_id", "left")
    return (flagged.groupBy(month_start(utc_date("opened_at")).alias("month"), "channel")
            .agg(F.count(F.lit(1)).alias("n_tickets"),
                 F.count_if(F.col("_joined")).alias("n_joined"),
                 F.count_if(F.col("_own_hash") == F.col("email_hash")).alias("n_own_match"))
            .withColumn("coverage", F.col("n_joined").cast("double") / F.col("n_tickets").cast("double")))
