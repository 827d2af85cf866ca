"""Mart laws and KPI edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carestar.operators.calendar import calendar_attributes, date_spine
from carestar.plans import jobs, kpis
from carestar.plans.marts import fct_billing, fct_treatments

BILL = ("bill_id string, patient_id string, treatment_id string, bill_date date, "
        "amount decimal(12,2), payment_method string, payment_status string")


def test_calendar_row_for_new_year(spark):
    bounds = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2023, 1, 1))], "lo date, hi date")
    row = calendar_attributes(date_spine(bounds)).first()
    assert tuple(row) == (dt.date(2023, 1, 1), 2023, 1, 1, "Jan", 1, 0, "Sun", 52, True)


def test_calendar_empty_and_long_spans(spark):
    empty = spark.createDataFrame([(None, None)], "lo date, hi date")
    assert date_spine(empty).count() == 0
    long = spark.createDataFrame([(dt.date(2000, 1, 1), dt.date(2000, 1, 1) + dt.timedelta(5999))],
                                 "lo date, hi date")
    assert date_spine(long).count() == 6000


def test_dim_date_has_no_gaps(spark, sf001):
    days = jobs.dim_date(spark, sf001)
    stats = days.agg(F.min("date_key"), F.max("date_key"), F.count("*"),
                     F.countDistinct("date_key")).first()
    assert stats[3] == stats[2] == (stats[1] - stats[0]).days + 1


def test_split_amounts(spark):
    # Made-up bills covering each status, an unknown status and a NULL amount.
    rows = [("B1", "P1", "T1", None, Decimal("10.00"), "Cash", "Paid"),
            ("B2", "P1", "T1", None, Decimal("5.50"), "Cash", "Pending"),
            ("B3", "P1", "T1", None, Decimal("-2.00"), "Cash", "Failed"),
            ("B4", "P1", "T1", None, Decimal("7.00"), "Cash", "paid"),
            ("B5", "P1", "T1", None, None, "Cash", "Paid"),
            ("B6", "P1", "T1", None, Decimal("1.00"), "Cash", None)]
    out = {r["bill_id"]: (r["amount_paid"], r["amount_pending"], r["amount_failed"])
           for r in fct_billing(spark.createDataFrame(rows, BILL)).collect()}
    z = Decimal("0.00")
    assert out == {"B1": (Decimal("10.00"), z, z), "B2": (z, Decimal("5.50"), z),
                   "B3": (z, z, Decimal("-2.00")), "B4": (z, z, z), "B5": (None, z, z),
                   "B6": (z, z, z)}


def test_treatment_fan_out_and_orphans(spark):
    treatments = spark.createDataFrame(
        [("T1", "A1", "MRI Scan", "x", Decimal("1.00"), None),
         ("T2", "A9", "ECG", "x", Decimal("2.00"), None),
         ("T3", None, "ECG", "x", Decimal("3.00"), None)],
        "treatment_id string, appointment_id string, treatment_type string, description string, "
        "cost decimal(12,2), treatment_date date")
    visits = spark.createDataFrame([("A1", "P1", "D1"), ("A1", "P2", "D1")],
                                   "appointment_id string, patient_id string, doctor_id string")
    rows = sorted((r["treatment_id"], r["patient_id"]) for r in
                  fct_treatments(treatments, visits).collect())
    assert rows == [("T1", "P1"), ("T1", "P2"), ("T2", None), ("T3", None)]


def test_ratios_without_bills_are_null(spark):
    empty = fct_billing(spark.createDataFrame([], BILL))
    rate = kpis.collection_rate(empty).first()
    assert rate["billed"] is None and rate["collection_rate"] is None
    per_patient = kpis.revenue_per_patient(empty).first()
    assert per_patient["patients"] == 0 and per_patient["revenue_per_patient"] is None


def test_approximate_patients_within_five_percent(spark, sf001):
    approx = {(r["year"], r["month"]): r["patients_estimate"]
              for r in jobs.approx_patients_by_month(spark, sf001).collect()}
    facts = jobs.fct_appointments(spark, sf001)
    exact = {(r["y"], r["m"]): r["n"] for r in facts.where(
        F.col("date_key").isNotNull() & F.col("patient_id").isNotNull()).groupBy(
        F.year("date_key").alias("y"), F.month("date_key").alias("m")).agg(
        F.countDistinct("patient_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_preview_rows_are_fact_rows(spark, sf001):
    preview = jobs.preview_rows(spark, sf001)
    assert preview.count() == 5
    assert preview.exceptAll(jobs.fct_treatments(spark, sf001)).count() == 0


def test_split_law_on_odd_tables(spark, odd):
    bills = jobs.fct_billing(spark, odd).where(
        F.col("payment_status").isin("Paid", "Pending", "Failed") & F.col("amount").isNotNull())
    bad = bills.where(F.col("amount_paid") + F.col("amount_pending") + F.col("amount_failed")
                      != F.col("amount"))
    assert bad.count() == 0


def test_dashboard_has_six_tabs(spark, sf001):
    from carestar.plans.dashboard import dashboard_tiles
    from carestar.plans.marts import build_star
    from carestar.plans.staging import RawTables, stage_all
    tiles = dashboard_tiles(build_star(stage_all(RawTables.read(spark, sf001))))
    tabs = {r["tab"] for r in tiles.select("tab").distinct().collect()}
    assert tabs == {"overview", "finance", "operations", "clinical", "patients", "recommendations"}


def test_star_join_keeps_fact_grain(spark):
    from carestar.operators.lookup import star_join
    facts = spark.createDataFrame([("B1", "P1"), ("B2", "P2"), ("B3", None)],
                                  "bill_id string, patient_id string")
    # Made-up dimension with a repeated key and a key no fact uses.
    patients = spark.createDataFrame([("P1", "Lumen"), ("P1", "Acme"), ("P9", "Corala")],
                                     "patient_id string, insurer string")
    out = star_join(facts, attributes={"patient_id": (patients, "patient_id", ["insurer"])})
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [("P1", "B1", "Acme"), ("P2", "B2", None), (None, "B3", None)], key=repr)
    kept = star_join(facts, filters=[(patients.where("insurer = 'Acme'").select("patient_id"),
                                      "patient_id")])
    assert [r["bill_id"] for r in kept.collect()] == ["B1"]
