"""Stored-table writes: modes, versions and compaction never delete stored rows."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from saltveil.sources.sinks import (GEN, append_generation, compact, current_version, insert_if_absent, promote,
                                    read_upserted, version_log, write_table, write_version)


def test_write_modes(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert write_table(df, f"{scratch}/t").count() == 2
    assert write_table(df, f"{scratch}/t", mode="append").count() == 4
    with pytest.raises(Exception):
        write_table(df, f"{scratch}/t")
    with pytest.raises(ValueError):
        write_table(df, f"{scratch}/t", mode="overwrite")


def test_versions_replace_without_deleting(spark, scratch):
    root = f"{scratch}/table"
    assert current_version(spark, root) is None
    first = write_version(spark.createDataFrame([(1,)], "id long"), root)
    v1 = current_version(spark, root)
    second = write_version(spark.createDataFrame([(2,), (3,)], "id long"), root)
    v2 = current_version(spark, root)
    assert v1 != v2 and first.count() == 1 and second.count() == 2
    assert spark.read.parquet(v1).count() == 1 and spark.read.parquet(v2).count() == 2
    assert [r.version_path for r in version_log(spark, root).collect()] == [v2, v1]
    assert version_log(spark, f"{scratch}/never_written").count() == 0


def test_insert_if_absent_picks_the_first_row_per_new_key(spark, scratch):
    path = f"{scratch}/stored"
    spark.createDataFrame([(1, "old", 0)], "k long, v string, t int").write.parquet(path)
    incoming = spark.createDataFrame([(1, "new", 5), (2, "late", 9), (2, "early", 3), (None, "x", 1)],
                                     "k long, v string, t int")
    out = insert_if_absent(spark, incoming, path, "k", first_by=[F.col("t").asc()])
    assert sorted(map(tuple, out.collect())) == [(1, "old", 0), (2, "early", 3)]
    assert insert_if_absent(spark, incoming, path, "k", first_by=[F.col("t").asc()]).count() == 2


def test_compaction_keeps_the_current_rows(spark, scratch):
    path, target = f"{scratch}/gens", f"{scratch}/compacted"
    for rows in ([(1, "a", 1), (2, "b", 1)], [(1, "c", 2)], [(2, "z", 0)]):
        append_generation(spark.createDataFrame(rows, "k long, v string, ts int"), path)
    order = [F.col("ts").desc()]
    before = sorted(map(tuple, read_upserted(spark, path, "k", order).collect()))
    after = sorted(map(tuple, compact(spark, path, "k", order, target).collect()))
    assert before == after == [(1, "c", 2), (2, "b", 1)]
    assert spark.read.parquet(path).select(GEN).distinct().count() == 3


def test_versions_are_dated_in_utc_on_any_machine(spark, scratch, monkeypatch):
    try:
        for zone in ("Asia/Tokyo", "America/New_York"):
            monkeypatch.setenv("TZ", zone)
            time.tzset()
            promote(spark, f"{scratch}/table", f"{scratch}/table/versions/{zone[:4]}")
            stored = version_log(spark, f"{scratch}/table").select(F.unix_micros("promoted_at")).first()[0]
            assert abs(stored / 1e6 - time.time()) < 60
    finally:
        monkeypatch.undo()
        time.tzset()


def test_an_empty_upserted_table_keeps_its_columns(spark, scratch):
    append_generation(spark.createDataFrame([], "id long, name string"), f"{scratch}/table")
    assert read_upserted(spark, f"{scratch}/table", "id", [F.col(GEN).desc()]).columns == ["id", "name"]
