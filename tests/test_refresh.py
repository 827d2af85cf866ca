"""Refreshing published marts in place, warehouses side by side, and the release without personal details."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from carestar.plans import jobs
from carestar.plans.pipeline import MART_NAMES, row_changes
from carestar.plans.release import CODES, LEFT_OUT, released_calendar, released_marts
from carestar.sources.layers import Warehouse
from tests.compare import spark_rows


@pytest.fixture()
def shared_warehouse(spark, scratch):
    """Jobs of the test keep their tables in one warehouse with databases of its own."""
    spark.conf.set("carestar.warehouse", scratch)
    spark.conf.set("carestar.database_prefix", "shared_")
    yield f"{scratch}/layers"
    spark.conf.unset("carestar.warehouse")
    spark.conf.unset("carestar.database_prefix")


def test_changes_pair_copies_off(spark):
    schema = "k int, t string"
    before = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "old"), (None, None)], schema)
    after = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "new"), (None, None)], schema)
    assert tuple(row_changes(before, after).first()) == (6, 5, 2, 3)
    assert tuple(row_changes(None, after).first()) == (0, 5, 5, 0)
    assert tuple(row_changes(before, after.where("false")).first()) == (6, 0, 0, 6)


def test_changes_shuffle_digests_not_rows(spark):
    rows = spark.range(2000).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 50).alias("wide"))
    plan = row_changes(rows, rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [row" in plan and "Aggregate [id" not in plan


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_marts_are_refreshed_where_they_stand(spark, shared_warehouse, request, sample):
    folder = request.getfixturevalue(sample)
    changes = {r.table_name: r for r in jobs.refresh_in_place(spark, folder, newest_day="2024-03-05").collect()}
    assert set(changes) == set(MART_NAMES)
    assert all(r.rows_after == r.rows_before + r.added - r.removed for r in changes.values())
    assert changes["fct_billing"].added > 0
    loads = spark.read.parquet(f"{folder}/raw_billing.parquet").where("bill_id IS NOT NULL AND substr(_loaded_at, 1, 10) <= '2024-03-05'")
    assert changes["fct_billing"].rows_after == loads.select("bill_id").distinct().count()
    wh = Warehouse(spark, shared_warehouse, "shared_")
    assert wh.table("analytics", "fct_billing").count() == changes["fct_billing"].rows_after
    again = {r.table_name: r for r in jobs.refresh_in_place(spark, folder).collect()}
    marts = jobs._star(spark, folder)
    for name in ("dim_patient", "fct_treatments"):
        assert spark_rows(wh.table("analytics", name)) == spark_rows(getattr(marts, name))
        assert again[name].rows_after == getattr(marts, name).count()


def test_staging_keeps_what_was_ingested(spark, shared_warehouse, sf001):
    report = jobs.ingest_raw_extracts(spark, sf001).collect()
    rows = sum(r.rows for r in report if r.table_name == "raw_doctors")
    staged = jobs.stg_doctors(spark, sf001).count()
    wh = Warehouse(spark, shared_warehouse, "shared_")
    assert wh.table("raw", "raw_doctors").count() == rows
    assert staged == wh.table("raw", "raw_doctors").where("doctor_id IS NOT NULL").select("doctor_id").distinct().count()


def test_warehouses_stand_side_by_side(spark, scratch):
    one, two = (Warehouse(spark, f"{scratch}/{name}", f"{name}_") for name in ("north", "south"))
    one.publish_table(spark.range(3), "analytics", "visits")
    two.publish_table(spark.range(5), "analytics", "visits")
    assert (one.table("analytics", "visits").count(), two.table("analytics", "visits").count()) == (3, 5)


def test_a_failed_step_leaves_no_record(spark, scratch):
    wh = Warehouse(spark, scratch, "failing_")
    with pytest.raises(RuntimeError):
        with wh.step():
            wh.publish_table(spark.range(1), "analytics", "half_done")
            raise RuntimeError("the step stops here")
    wh.publish_table(spark.range(2), "analytics", "done")
    assert [name for _, name, _ in Warehouse(spark, scratch, "failing_").reattach()] == ["done"]


def test_only_own_replaced_versions_are_removed(spark, scratch):
    Warehouse(spark, scratch, "tidy_").publish_table(spark.range(1), "analytics", "visits")
    wh = Warehouse(spark, scratch, "tidy_")
    for n in (2, 3, 4):
        wh.publish_table(spark.range(n), "analytics", "visits")
    old = wh.superseded_versions()
    assert len(old) == 3 and wh.remove_replaced() == 2
    assert [os.path.exists(path) for path in old] == [True, False, False]
    assert wh.table("analytics", "visits").count() == 4 and wh.remove_replaced() == 0


def test_release_has_equal_codes_and_no_personal_details(spark, odd):
    secret = b"made up for this test"
    star = jobs._star(spark, odd)
    released = released_marts(star, secret)
    for name, df in released.items():
        original = getattr(star, name)
        assert not set(df.columns) & {*LEFT_OUT.get(name, ()), *CODES, "date_of_birth"}
        assert df.count() == original.count()
        for key in set(CODES) & set(original.columns):
            ids = {r[0] for r in original.select(key).distinct().collect()}
            codes = {r[0] for r in df.select(CODES[key]).distinct().collect()}
            assert codes == {None if x is None else hmac.new(secret, x.encode(), hashlib.sha256).hexdigest() for x in ids}
    assert released["dim_patient"].where(F.col("birth_year") > 2030).count() == 0
    text = "".join(df._jdf.queryExecution().toString() for df in released.values())
    assert secret.decode() not in text and secret.hex() not in text
    with pytest.raises(ValueError):
        released_marts(star, b"")


def test_released_calendar_needs_no_staged_rows(spark, odd):
    star = jobs._star(spark, odd)
    release = {name: df.localCheckpoint() for name, df in released_marts(star, b"made up for this test", [m for m in MART_NAMES if m != "dim_date"]).items()}
    calendar = released_calendar(release)
    assert "Window" not in calendar._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(calendar.collect()) == sorted(star.dim_date.collect())


def test_released_bills_add_up_per_patient(spark, shared_warehouse, sf001):
    bills = jobs.anonymised_release(spark, sf001, secret=b"made up for this test")
    original = jobs._star(spark, sf001).fct_billing
    per_code, per_patient = (sorted(repr(tuple(r)[1:]) for r in df.groupBy(key).agg(F.count("*"), F.sum("amount")).collect())
                             for df, key in ((bills, "patient_code"), (original, "patient_id")))
    assert per_code == per_patient
    assert {t.name for t in spark.catalog.listTables("shared_release")} == set(MART_NAMES)
