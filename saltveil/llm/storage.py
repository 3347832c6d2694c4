"""Intermediate tables in the shared folder that spark.checkpoint.dir names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saltveil.session import work_path


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    This cuts lineage so that later steps neither repeat the work nor depend on
    the executors that did it.
    """
    path = work_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
