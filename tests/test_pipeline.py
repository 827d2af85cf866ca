"""Publishing layers, the star-schema build, the catalog and the daily refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestar.plans.pipeline import (MART_NAMES, RefreshFailed, attach_raw_folder,
                                     build_star_schema, ingest_raw_extracts, publish_staging,
                                     refresh_all, run_checks, table_catalog)
from carestar.plans import jobs
from carestar.sources.extracts import LINE_SCHEMA
from carestar.sources.layers import Warehouse

STAMP = "2026-06-20T06:00:00.000000+00:00"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_replaces_only_tables_with_files(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    attach_raw_folder(wh, sf001)
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet").where(
        F.col("file_name").startswith("doctors_"))
    report = ingest_raw_extracts(wh, lines, STAMP).collect()
    assert [(r["table_name"], r["rows"]) for r in report] == [
        ("raw_doctors", lines.where("line_number > 1 AND line != ''").count())]
    doctors = wh.table("raw", "raw_doctors")
    assert doctors.where(F.col("_loaded_at") != STAMP).count() == 0
    assert doctors.count() == report[0]["rows"]
    assert wh.table("raw", "raw_patients").count() == spark.read.parquet(
        f"{sf001}/raw_patients.parquet").count()


def test_ingest_fails_on_unreadable_file(spark, scratch):
    wh = Warehouse(spark, scratch)
    lines = spark.createDataFrame([("patients_009_01.csv", 2, "P1,Ann")], LINE_SCHEMA)
    with pytest.raises(RefreshFailed):
        ingest_raw_extracts(wh, lines, STAMP)


def test_star_build_is_repeatable_and_reattaches(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    attach_raw_folder(wh, sf001)
    first = {r["table_name"]: r["rows"] for r in build_star_schema(wh, publish_staging(wh)).collect()}
    snapshot = {m: _rows(wh.table("analytics", m)) for m in ("dim_doctor", "fct_billing")}
    second = {r["table_name"]: r["rows"] for r in build_star_schema(wh, publish_staging(wh)).collect()}
    assert first == second and set(first) == set(MART_NAMES)
    assert first["fct_appointments"] == jobs.fct_appointments(spark, sf001).count()
    for m, rows in snapshot.items():
        assert _rows(wh.table("analytics", m)) == rows
    for db in ("analytics", "staging", "raw"):
        for t in spark.catalog.listTables(db):
            spark.sql(f"DROP {'VIEW' if t.tableType == 'VIEW' else 'TABLE'} `{db}`.`{t.name}`")
    attached = wh.reattach()
    assert len(attached) == 16
    assert _rows(wh.table("analytics", "dim_doctor")) == snapshot["dim_doctor"]


def test_catalog_lists_sixteen_relations(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    attach_raw_folder(wh, sf001)
    build_star_schema(wh, publish_staging(wh))
    cat = table_catalog(wh)
    rels = {(r["layer"], r["relation"], r["kind"]) for r in cat.collect()}
    assert len(rels) == 16
    assert ("staging", "stg_billing", "view") in rels
    dtypes = {(r["relation"], r["column_name"]): r["data_type"] for r in cat.collect()}
    assert dtypes[("fct_billing", "amount")] == "decimal(12,2)"
    assert dtypes[("dim_date", "is_weekend")] == "boolean"


def test_refresh_twice_gives_the_same_report(spark, sf001, scratch):
    wh = Warehouse(spark, scratch)
    attach_raw_folder(wh, sf001)
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    # The landed extracts repeat keys, so the run ends as failed after publishing.
    reports = []
    for _ in range(2):
        with pytest.raises(RefreshFailed) as failure:
            refresh_all(wh, lines, loaded_at=STAMP)
        reports.append(_rows(failure.value.report))
    with pytest.raises(RefreshFailed) as alone:
        run_checks(wh)
    assert reports[0] == reports[1] == _rows(alone.value.report) and len(reports[0]) == 31


def test_ingest_fails_without_the_key_column(spark, scratch):
    # A made-up extract whose key column is misspelt.
    lines = spark.createDataFrame([("doctors_1.csv", 1, "doctorid,email"), ("doctors_1.csv", 2, "D1,a")], LINE_SCHEMA)
    with pytest.raises(RefreshFailed, match="doctors_1.csv has no column doctor_id"):
        ingest_raw_extracts(Warehouse(spark, scratch), lines, STAMP)


def test_models_are_published_and_views_follow_the_raw_table(spark, sf001, odd, scratch):
    rows = jobs.stg_doctors(spark, sf001).count()
    assert spark.catalog.getTable("staging.stg_doctors").tableType == "VIEW"
    assert spark.table("staging.stg_doctors").count() == rows
    Warehouse(spark, scratch).attach_table("raw", "raw_doctors", f"{odd}/raw_doctors.parquet")
    assert _rows(spark.table("staging.stg_doctors")) == _rows(jobs.stg_doctors(spark, odd))
    for folder in (sf001, odd):
        published = _rows(jobs.dim_doctor(spark, folder))
        assert _rows(spark.table("analytics.dim_doctor")) == published


def test_relation_switches_between_view_and_table(spark, scratch):
    from decimal import Decimal

    wh = Warehouse(spark, f"{scratch}/wh")
    df = spark.createDataFrame([("a", Decimal("1.50"))], "k string, amount decimal(12,2)")
    wh.publish_table(df, "analytics", "switching")
    wh.publish_view("analytics", "switching", "SELECT 'b' AS k, CAST(2 AS DECIMAL(12,2)) AS amount")
    assert [tuple(r) for r in wh.table("analytics", "switching").collect()] == [("b", Decimal("2.00"))]
    wh.publish_table(df, "analytics", "switching")
    got = wh.table("analytics", "switching")
    assert got.schema.simpleString() == "struct<k:string,amount:decimal(12,2)>"
    assert [tuple(r) for r in got.collect()] == [("a", Decimal("1.50"))]
    assert spark.catalog.getTable("analytics.switching").tableType != "VIEW"
