"""Follow-up lists and histories against rows worked out by hand.  All records are made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from carestar.plans import followup, forecast, history, jobs, people
from carestar.plans.marts import fct_billing
from carestar.plans.staging import BILLING, PATIENTS, stage
from tests.conftest import data_root

DAYS = {n: f"2024-03-{n:02d}T06:00:00.000000+00:00" for n in range(1, 32)}


def raw(spark, entity, rows):
    """Raw rows of an entity: the day of the load and the columns that aren't NULL."""
    columns = [*entity.columns, "_loaded_at", "_source_file"]
    values = [tuple({**row, "_loaded_at": DAYS[day], "_source_file": f"{entity.name}_{day}.csv"}.get(c) for c in columns) for day, row in rows]
    return spark.createDataFrame(values, ", ".join(f"`{c}` string" for c in columns)).repartition(3)


def test_patient_history_keeps_details_that_return(spark):
    def at(insurer, **more):
        return {"patient_id": "P1", "first_name": "ann", "insurance_provider": insurer, **more}
    rows = [(1, at("North")), (2, at(" North ")), (3, at("South")), (3, at("South")), (3, at("West")), (5, at("North", first_name="ANN")),
            (6, at("North", email="a@x.org")), (4, {"patient_id": " P1"}), (9, {"patient_id": " P1"}), (2, {"first_name": "nobody"})]
    df = raw(spark, PATIENTS, rows)
    found = history.dim_patient_history(df)
    got = {(r.patient_id, r.first_name, r.insurance_provider, r.email, r.valid_from, r.valid_to, r.is_current) for r in found.collect()}
    assert got == {
        ("P1", "Ann", "North", None, DAYS[1], DAYS[3], False), ("P1", "Ann", "South", None, DAYS[3], DAYS[5], False),
        ("P1", "Ann", "North", None, DAYS[5], DAYS[6], False), ("P1", "Ann", "North", "a@x.org", DAYS[6], None, True),
        ("P1", None, None, None, DAYS[4], None, True)}
    current = found.where("is_current").select(*PATIENTS.columns)
    assert sorted(map(tuple, current.collect()), key=repr) == sorted(map(tuple, stage(PATIENTS, df).collect()), key=repr)
    again = history.dim_patient_history(df.unionByName(df))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, found.collect()), key=repr)


def test_payment_recovery_counts_from_the_status_that_held(spark):
    def bill(key, status, amount="10"):
        return {"bill_id": key, "payment_status": status, "amount": amount}
    rows = [(1, bill("B1", "Failed")), (4, bill("B1", "Paid")), (6, bill("B1", "Failed")), (10, bill("B1", "Paid")), (12, bill("B1", " Paid ", "7.5")),
            (1, bill("B2", "Failed")), (3, bill("B2", "Paid", None)), (2, bill("B3", None)), (5, bill("B3", None, None)),
            (8, bill("B4", "Pending")), (9, bill("B4", "Paid")), (9, bill("B4", "Pending")), (9, bill(None, "Paid"))]
    found = history.payment_recovery(raw(spark, BILLING, rows))
    assert {tuple(r) for r in found.collect()} == {
        ("Failed", "Paid", 2, Decimal("7.50"), 5.5), (None, None, 1, None, 0.0), ("Pending", "Paid", 1, Decimal("10.00"), 1.0)}


def test_receivables_by_age(spark):
    def bill(patient, status, amount, day):
        return {"bill_id": f"{patient}{status}{amount}{day}", "patient_id": patient, "payment_status": status, "amount": amount, "bill_date": day}
    rows = [(1, bill("P1", "Pending", "1", "2024-06-30")), (1, bill("P1", "Failed", "2", "2024-05-31")), (1, bill("P1", "Failed", "4", "2024-05-30")),
            (1, bill("P1", "Pending", "8", "2024-05-01")), (1, bill("P1", "Pending", "16", "2024-04-01")), (1, bill("P1", "Pending", "-32", None)),
            (1, bill("P1", "Pending", "x", "2020-01-01")), (1, bill("P1", "Pending", "64", "2024-07-01")), (1, bill("P2", "Paid", "1", "2024-08-01")),
            (1, bill(None, "Failed", None, "2024-06-01"))]
    billing = fct_billing(stage(BILLING, raw(spark, BILLING, rows)))
    zero, money = Decimal("0.00"), lambda x: Decimal(x).quantize(Decimal("0.01"))
    assert {tuple(r) for r in followup.receivables_aging(billing, "2024-06-30").collect()} == {
        ("P1", 7, money(-7), money(6), money(-1), money(3), money(12), money(16), zero, money(-32), date(2020, 1, 1)),
        (None, 1, zero, zero, zero, zero, zero, zero, zero, zero, date(2024, 6, 1))}
    latest = {r.patient_id: r for r in followup.receivables_aging(billing).collect()}
    assert (latest["P1"].open_bills, latest["P1"].days_31_60) == (8, money(65))


def test_every_outcome_of_a_reconciliation(spark):
    treatments = spark.createDataFrame(
        [("short", 10), ("short", 12), ("matched", 10), ("over", 10), ("unbilled", 10), ("no cost", None), ("no amount", 10), ("refund", 0)],
        "treatment_id string, cost int").selectExpr("treatment_id", "CAST(cost AS DECIMAL(12,2)) AS cost")
    billing = spark.createDataFrame(
        [("short", "b1", 4), ("short", "b1", 5), ("short", "b2", 5), ("matched", "b3", 10), ("over", "b4", 11), ("no cost", "b5", 3),
         ("no amount", "b6", None), ("no amount", "b7", 10), ("refund", "b8", -1), (None, "b9", 2), ("stray", "b10", None)],
        "treatment_id string, bill_id string, amount int").selectExpr("treatment_id", "bill_id", "CAST(amount AS DECIMAL(12,2)) AS amount")
    found = {r.treatment_id: (r.cost, r.bills, r.billed, r.difference, r.outcome)
             for r in followup.charge_reconciliation(treatments, billing).collect()}
    assert found == {
        "short": (10, 2, 9, -1, "short"), "matched": (10, 1, 10, 0, "matched"), "over": (10, 1, 11, 1, "over"), "unbilled": (10, 0, None, None, "unbilled"),
        "no cost": (None, 1, 3, None, "unknown"), "no amount": (10, 2, 10, 0, "unknown"), "refund": (0, 1, -1, -1, "short"),
        None: (None, 1, 2, None, "no_treatment"), "stray": (None, 1, None, None, "no_treatment")}


def test_retention_counts_a_patient_once_a_month(spark):
    patients = spark.createDataFrame(
        [("P1", date(2024, 1, 31)), ("P1", date(2024, 2, 5)), ("P2", date(2024, 1, 1)), ("P3", None), ("P4", date(2024, 3, 3))],
        "patient_id string, registration_date date")
    visits = spark.createDataFrame(
        [("P1", date(2024, 2, 1), "Completed"), ("P1", date(2024, 2, 9), "Completed"), ("P1", date(2023, 12, 31), "Completed"),
         ("P2", date(2024, 2, 29), "Completed"), ("P2", date(2024, 1, 1), "No-show"), ("P2", date(2025, 1, 1), "Completed"),
         ("P3", date(2024, 2, 1), "Completed"), ("P4", None, "Completed"), (None, date(2024, 2, 1), "Completed")],
        "patient_id string, date_key date, status string")
    assert {tuple(r) for r in followup.cohort_retention(patients, visits).collect()} == {
        (date(2024, 1, 1), 1, 2, 2, 1.0), (date(2024, 1, 1), 12, 2, 1, 0.5)}


def test_unusual_charges_by_type_in_any_case(spark):
    costs = [("Scan", 10), ("SCAN", 20), ("scan", 30), ("Scan", 40), ("Scan", 78), ("Scan", 500), (None, 5), (None, 5), (None, 6), (None, 5), (None, 5), ("X", None)]
    rows = [(f"T{i}", "A", kind, cost) for i, (kind, cost) in enumerate(costs)]
    treatments = (spark.createDataFrame(rows, "treatment_id string, appointment_id string, treatment_type string, cost int")
                  .withColumn("cost", F.col("cost").cast("decimal(12,2)")))
    # Scan: quartiles 22.5 and 68.5; no type: both 5.
    assert {(r.treatment_id, r.low, r.high) for r in followup.unusual_charges(treatments).collect()} == {
        ("T5", -115.5, 206.5), ("T8", 5.0, 5.0)}
    assert followup.unusual_charges(treatments, k=100).count() == 1


def test_people_behind_several_registrations(spark):
    # Made-up people.
    rows = [("P1", "Ann Lee", "1990-01-01", "555-010", None, None), ("P2", "Ann Lee", "1990-01-01", None, "a@x", " "),
            ("P3", "Ann Lee", None, None, "a@x", "I1"), ("P0", "Ann Lee", None, "no", None, "I1"), ("P0", "Ann Lee", None, "no", None, "I1"),
            ("P4", "Ann Lee", "1991-01-01", "none", "", " "), ("P5", "Bob Ray", "1990-01-01", "555 010", "a@x", "I1"),
            ("P6", "Bob Ray", None, "(555)010", None, None), ("P7", None, "1990-01-01", "555010", "a@x", "I1"),
            ("P8", None, "1990-01-01", "555010", "a@x", "I1")]
    patients = spark.createDataFrame(rows, "patient_id string, full_name string, date_of_birth string, contact_number string, "
                                           "email string, insurance_number string")
    assert {tuple(r) for r in people.duplicate_patients(patients).collect()} == {
        *((p, "P0", 4) for p in ("P0", "P1", "P2", "P3")), ("P5", "P5", 2), ("P6", "P5", 2)}
    assert people.duplicate_patients(patients.where("false")).count() == 0


def test_forecast_follows_weekdays_and_ignores_later_visits(spark):
    start, rows = date(2024, 1, 1), []
    for day in range(56 + 28):
        at = start + timedelta(day)
        rows += [("D1", at)] * (40 if at.weekday() == 0 else 5)
    rows += [("D2", start - timedelta(90)), ("unknown", start), ("D1", None)]
    visits = spark.createDataFrame(rows, "doctor_id string, date_key date")
    doctors = spark.createDataFrame([("D1", "North"), ("D2", "South")], "doctor_id string, hospital_branch string")
    cutoff = start + timedelta(55)
    found = forecast.visit_forecast(visits, doctors).collect()
    assert len(found) == 3 * 28 and {r.date_key for r in found} == {cutoff + timedelta(d) for d in range(1, 29)}
    for r in found:
        if r.hospital_branch == "North":
            assert r.visits == (40 if r.date_key.weekday() == 0 else 5) and abs(r.expected_visits - r.visits) < 0.5
        else:
            assert r.visits == 0 and (r.expected_visits == 0) >= (r.hospital_branch == "South")
    assert abs(sum(r.expected_visits for r in found if r.hospital_branch is None) - 28 / 56) < 1e-9
    earlier = forecast.visit_forecast(visits.where(F.col("date_key") <= F.lit(cutoff)), doctors, cutoff).collect()
    assert {r[:3] for r in earlier} == {r[:3] for r in found}


def test_forecast_error_against_weekday_means(spark):
    folder = f"{data_root()}/sf0.01"
    found = jobs.visit_forecast(spark, folder).collect()
    cutoff = min(r.date_key for r in found) - timedelta(1)
    star = jobs._star(spark, folder)
    branches = {r.doctor_id: r.hospital_branch for r in star.dim_doctor.collect()}
    means = Counter()
    for r in star.fct_appointments.where("date_key IS NOT NULL").select("doctor_id", "date_key").collect():
        if cutoff - timedelta(56) < r.date_key <= cutoff:
            means[branches.get(r.doctor_id), r.date_key.weekday()] += 1 / 8
    plain = sum((means[r.hospital_branch, r.date_key.weekday()] - r.visits) ** 2 for r in found)
    assert sum((r.expected_visits - r.visits) ** 2 for r in found) <= 1.05 * plain
