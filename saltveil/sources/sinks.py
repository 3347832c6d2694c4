"""Writing stored tables: versions, append, insert-if-absent and upsert.

Nothing here deletes stored files. A table that a job *replaces* is kept
as versions: each run writes a fresh version folder and then records it in
the table's ``_versions`` log; readers take the latest recorded version, so
a half-written run is never visible and earlier versions stay readable.

Parquet has no MERGE. An upserted table is kept as *generations*: each
merge appends its rows as a new generation (a ``_gen`` partition) and
readers take, per key, the row that ranks first in the table's precedence
order. Appending never rewrites stored files, so a merge is cheap at any
table size, and merging the same rows twice changes nothing a reader sees.
``compact`` folds the generations into one when reads grow slow.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.operators.orders import latest_per_key

GEN = "_gen"
VERSION_LOG = "_versions"
VERSION_LOG_SCHEMA = "version_path string, promoted_at timestamp, note string"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a new table (``errorifexists``) or bulk-append rows (``append``); read back.

    To recreate a table, write a new version with ``write_version`` instead:
    stored files are never deleted.
    """
    if mode not in ("errorifexists", "error", "append"):
        raise ValueError(f"unsupported write mode {mode!r}; write a new version to replace a table")
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def new_version(root: str) -> str:
    """A fresh, sortable version folder below ``root``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root}/versions/{stamp}-{uuid.uuid4().hex[:8]}"


def promote(spark: SparkSession, root: str, version: str, note: str = "") -> None:
    """Record ``version`` as the current version of the table at ``root``."""
    last = version_log(spark, root).agg(F.max("promoted_at")).first()[0]
    now = dt.datetime.now(dt.timezone.utc)
    if last:
        # A clock set back must not make an older version the current one. Collected times are local.
        now = max(now, last.astimezone(dt.timezone.utc) + dt.timedelta(microseconds=1))
    row = [(version, now, note)]
    spark.createDataFrame(row, VERSION_LOG_SCHEMA) \
        .write.mode("append").parquet(f"{root}/{VERSION_LOG}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest promoted version folder of ``root``, or None if none was promoted."""
    log = read_or_empty(spark, f"{root}/{VERSION_LOG}", VERSION_LOG_SCHEMA)
    row = log.orderBy(F.col("promoted_at").desc(), F.col("version_path").desc()).first()
    return row.version_path if row else None


def version_log(spark: SparkSession, root: str) -> DataFrame:
    """Every promoted version of ``root``, newest first: what readers saw, and from when."""
    log = read_or_empty(spark, f"{root}/{VERSION_LOG}", VERSION_LOG_SCHEMA)
    return log.orderBy(F.col("promoted_at").desc(), F.col("version_path").desc())


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Replace the table at ``root`` by writing and promoting a new version."""
    version = new_version(root)
    df.write.parquet(version)
    promote(df.sparkSession, root, version)
    return df.sparkSession.read.parquet(version)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table, or an empty one when it was never written.

    Only a missing path counts as empty; any other error propagates.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if (e.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def insert_if_absent(spark: SparkSession, incoming: DataFrame, path: str, key: str,
                     first_by=None) -> DataFrame:
    """Append incoming rows whose key is not stored yet; never touch stored rows.

    Several incoming rows of one new key reduce to the first in ``first_by``
    order (or any one of them). Rerunning with the same input appends
    nothing, since the keys are then stored.
    """
    stored = read_or_empty(spark, path, incoming.schema)
    fresh = incoming.where(F.col(key).isNotNull())
    fresh = latest_per_key(fresh, key, first_by) if first_by is not None else fresh.dropDuplicates([key])
    new_rows = fresh.join(stored.select(key).distinct(), key, "left_anti")
    new_rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def last_generation(spark: SparkSession, path: str) -> int | None:
    """The highest generation stored at ``path``, or None for a new table."""
    stored = read_or_empty(spark, path, f"{GEN} long")
    return stored.agg(F.max(GEN)).first()[0]


def append_generation(batch: DataFrame, path: str, generation: int | None = None) -> None:
    """Append a batch of rows to an upserted table as one new generation, after all stored ones.

    The generation's folder is written directly, so even a batch without rows leaves the table's columns.
    """
    if generation is None:
        last = last_generation(batch.sparkSession, path)
        generation = 0 if last is None else last + 1
    batch.write.mode("append").parquet(f"{path}/{GEN}={generation}")


def read_upserted(spark: SparkSession, path: str, key, precedence) -> DataFrame:
    """Current rows of an upserted table: per key, the first row in ``precedence``.

    ``precedence`` is a list of sort expressions, e.g. ``[F.col("received_at").desc()]``
    (latest version wins whatever the merge order) or ``[F.col("_gen").desc()]``
    (the latest merge wins). The generation column is dropped.
    """
    stored = spark.read.parquet(path)
    return latest_per_key(stored, key, list(precedence)).drop(GEN)


def upsert(spark: SparkSession, batch: DataFrame, path: str, key, precedence) -> DataFrame:
    """Merge a batch into the stored table by key and return the current rows."""
    append_generation(batch, path)
    return read_upserted(spark, path, key, precedence)


def compact(spark: SparkSession, path: str, key, precedence, target: str) -> DataFrame:
    """Write the current rows of ``path`` as a single generation at ``target``."""
    current = read_upserted(spark, path, key, precedence)
    append_generation(current, target)
    return spark.read.parquet(target).drop(GEN)
