"""Publishing a curated layer: mask, audit, then put it where analysts read.

Spark has no owner-privilege views, so the curated layer is materialised in
its own location and storage permissions decide who reads which zone. Masked
tables are first written to private shared storage and audited there, as
files and not as the plan that produced them. Only a copy that passes every
audit enters the curated zone, where a log records it as the published version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.operators import audit as V
from saltveil.operators import masking as M
from saltveil.operators.common import union_all
from saltveil.operators.published import CONTENTS
from saltveil.operators.quality import check_drift
from saltveil.operators.vault import sync_salts, unsalted
from saltveil.session import work_path
from saltveil.sources.sinks import current_version, new_version, promote


class PublishError(RuntimeError):
    """A publication requirement failed; nothing was promoted."""


def published_version(spark: SparkSession, out_root: str) -> str | None:
    """The folder of the currently published version, if any."""
    return current_version(spark, out_root)


def publish_curated(spark: SparkSession, raw: dict[str, DataFrame], policies: DataFrame,
                    vault_path: str, out_root: str, sensitive: dict[str, DataFrame],
                    vault_base: DataFrame | None = None) -> DataFrame:
    """Mask every policy table, audit the result and publish it as a new version under ``out_root``.

    Steps: sync salts for every customer (vault written and read back);
    a policy column missing from its raw table is fatal, unlisted raw
    columns are withheld and reported in the version's ``_drift`` table;
    mask and write each table to private storage; audit these files
    (forbidden columns, pseudonym format, raw values or salts in any string
    cell, customers without a salt); copy them below ``out_root`` and record
    the version in its log. If an audit fails, nothing of it is written there.

    ``sensitive`` maps 'table.column' to a one-column DataFrame of raw
    values that must not appear in any curated cell; the synced vault's
    salts are added to it. Returns table_name, n_rows, columns per table.
    """
    vault = sync_salts(spark, raw["shop_customers"], vault_path, base=vault_base)
    names = sorted(r.table_name for r in policies.select("table_name").distinct().collect())
    drift = check_drift(spark, policies, raw)
    missing = drift.where(F.col("issue") == "missing").collect()
    if missing:
        raise PublishError("policy columns missing from raw tables: "
                           + ", ".join(f"{r.table_name}.{r.column_name}" for r in missing))

    private = work_path(spark, "publication")
    drift.write.parquet(f"{private}/_drift")
    columns = {}
    for name in names:
        rules = M.rules_for(policies, name)
        masked = M.apply_policy(M.prepare_for_policy(name, raw[name]), rules, vault, name)
        masked.write.parquet(f"{private}/{name}")
        columns[name] = masked.columns

    written = {name: spark.read.parquet(f"{private}/{name}") for name in names}
    hash_cols = [(t, c) for t, df in written.items() for c in df.columns if c.endswith("_hash")]
    findings = {"forbidden_columns": V.forbidden_columns(spark, written).first()[0]}
    if hash_cols:
        bad = V.hash_format(written, hash_cols).agg(F.sum("n_bad")).first()[0] or 0
        findings["hash_format"] = bad
    sources = dict(sensitive)
    sources["salt_keys.salt"] = vault.select("salt")
    findings["raw_value_leaks"] = V.raw_value_leaks(written, sources).agg(F.sum("n_cells")).first()[0] or 0
    findings["salt_coverage"] = unsalted(raw["shop_customers"], vault).count()
    failed = {k: v for k, v in findings.items() if v}
    if failed:
        raise PublishError(f"audits failed, nothing was published: {failed}")

    version = new_version(out_root)
    for name in ("_drift", *names):
        spark.read.parquet(f"{private}/{name}").write.parquet(f"{version}/{name}")
    contents = union_all([
        written[name].agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"),
                F.lit(",".join(columns[name])).alias("columns"))
        for name in names])
    contents.withColumn("version_path", F.lit(version)).coalesce(1).write.parquet(f"{version}/{CONTENTS}")
    promote(spark, out_root, version, ",".join(names))
    return spark.read.parquet(f"{version}/{CONTENTS}").drop("version_path")
