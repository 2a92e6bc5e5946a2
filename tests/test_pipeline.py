"""Stored-table jobs: rebuilds, idempotent landing and incremental merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from verba import jobs
from verba.plans import pipeline


def test_build_silver_writes_every_table_with_its_rows(spark, sf001, workdir):
    status = {r.table_name: (r.status, r.row_count) for r in pipeline.build_silver(spark, sf001, workdir).collect()}
    assert set(status) == set(pipeline.SILVER_SOURCES)
    for name, (state, count) in status.items():
        assert state == "written"
        assert count == getattr(jobs, name)(spark, sf001).count()


def test_landing_twice_adds_nothing(spark, sf001, workdir):
    first = {r.table_name: r.row_count for r in pipeline.land(spark, sf001, workdir).collect()}
    again = {r.table_name: r.row_count for r in pipeline.land(spark, sf001, workdir).collect()}
    assert first["bronze_ceap_pages"] == jobs.ingest_expenses(spark, sf001).count()
    assert set(again.values()) == {0}


def test_gold_keys_are_dense_and_no_expense_is_lost(spark, sf001, workdir):
    status = {r.table_name: r.row_count for r in jobs.build_gold(spark, sf001, workdir).collect()}
    assert status["fact_expenses"] == jobs.silver_expenses(spark, sf001).count()
    fact = spark.read.parquet(os.path.join(workdir, "fact_expenses"))
    keys = fact.agg(F.min("despesa_key"), F.max("despesa_key"), F.count_distinct("despesa_key")).first()
    assert tuple(keys) == (1, status["fact_expenses"], status["fact_expenses"])
    assert fact.where("fornecedor_key is null or categoria_key is null").count() == 0


def test_merge_equals_full_rebuild(spark, sf001, workdir):
    landed = spark.read.parquet(f"{sf001}/ceap_pages.parquet").select("landed_at").orderBy("landed_at").collect()
    desde = landed[len(landed) // 2].landed_at
    result = {r.table_name: (r.inseridos, r.total) for r in pipeline.merge_landings(spark, sf001, workdir, desde).collect()}
    for name, (added, total) in result.items():
        assert total == getattr(jobs, name)(spark, sf001).count(), name
    assert result["silver_expenses"][0] > 0
    stored = spark.read.parquet(os.path.join(workdir, "silver", "silver_expenses"))
    assert stored.exceptAll(jobs.silver_expenses(spark, sf001)).count() == 0


def test_merge_after_a_stop_adds_no_sanction_twice(spark, sf001, workdir, monkeypatch):
    landed = spark.read.parquet(f"{sf001}/sanction_pages.parquet").select("landed_at").orderBy("landed_at").collect()
    desde = landed[len(landed) // 2].landed_at
    pipeline.merge_landings(spark, sf001, workdir, desde)
    rebuilt = jobs.silver_sanctions(spark, sf001).count()
    # As if the run had stopped before it recorded the merged files.
    kept = spark.read.parquet(os.path.join(workdir, "_merged_files")).limit(0)
    read = pipeline.sinks.read_table
    monkeypatch.setattr(pipeline.sinks, "read_table", lambda s, path, *a: kept if path.endswith("_merged_files") else read(s, path, *a))
    again = {r.table_name: r for r in pipeline.merge_landings(spark, sf001, workdir, "1900-01-01").collect()}
    assert again["silver_sanctions"].total == rebuilt
