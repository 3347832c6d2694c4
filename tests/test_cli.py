"""The command line lists every folder-level job and runs one."""

from __future__ import annotations

from saltveil.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    for name in ("top_pseudonyms_by_revenue", "load_shop_tables", "verify_curated_layer", "profile_columns"):
        assert name in jobs
    assert "curated_layer" not in jobs


def test_run_writes_a_new_table(spark, small_dir, scratch):
    out = f"{scratch}/report"
    assert main(["run", "count_orders", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["orders_visible"]
