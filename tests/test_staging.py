"""Deduplication and staging on hand-made raw rows."""

from __future__ import annotations

from carestar.plans.audits import staging_rejects
from carestar.plans.staging import APPOINTMENTS, PATIENTS, RawTables, rejected_raw_rows, stage

RAW_APPOINTMENT = ("appointment_id string, patient_id string, doctor_id string, "
                   "appointment_date string, appointment_time string, reason_for_visit string, "
                   "status string, _loaded_at string, _source_file string")

L1 = "2024-01-01T06:00:00.000000+00:00"
L2 = "2024-01-02T06:00:00.000000+00:00"

# Made-up rows: a corrected visit, exact copies, a padded key and a NULL key.
ROWS = [
    ("A1", "P1", "D1", "2024-01-01", "8:00", "Routine visit", "Scheduled", L1, "appointments_20240101.csv"),
    ("A1", "P1", "D1", "2024-01-01", "8:00", "Routine visit", "Completed", L2, "appointments_20240102.csv"),
    ("A2", "P2", "D1", "2024-01-03", "9:15:00", "Follow-up", " No-show ", L1, "appointments_20240101.csv"),
    ("A2", "P2", "D1", "2024-01-03", "9:15:00", "Follow-up", " No-show ", L1, "appointments_20240101.csv"),
    ("A2", "P2", "D1", "2024-01-03", "9:15:00", "Follow-up", " No-show ", L1, "appointments_20240101.csv"),
    ("A3", "P3", "D2", "2024-01-04", "10:00", "Therapy session", "Cancelled", L1, "appointments_20240101.csv"),
    ("A3", "P3", "D2", "2024-01-04", "10:00", "Therapy session", "Cancelled", L1, "appointments_20240101.csv"),
    ("A3", "P9", "D2", "2024-01-04", "10:00", "Therapy session", "Cancelled", L1, "appointments_20240101.csv"),
    (" A3", "P3", "D2", "2024-01-04", "10:00", "Therapy session", "Completed", L1, "appointments_20240101.csv"),
    (None, "P4", "D2", "2024-01-05", "11:00", "Urgent care", "Completed", L2, "appointments_20240102.csv"),
]


def _raw(spark):
    return spark.createDataFrame(ROWS, RAW_APPOINTMENT)


def test_latest_load_wins_and_ties_break_on_data(spark):
    got = {(r["appointment_id"], r["patient_id"], r["status"])
           for r in stage(APPOINTMENTS, _raw(spark)).collect()}
    assert got == {("A1", "P1", "Completed"), ("A2", "P2", "No-show"), ("A3", "P3", "Cancelled"),
                   ("A3", "P3", "Completed")}


def test_dedup_does_not_depend_on_partitioning(spark):
    base = sorted(map(tuple, stage(APPOINTMENTS, _raw(spark)).collect()))
    for n in (1, 3, 7):
        shuffled = _raw(spark).repartition(n)
        assert sorted(map(tuple, stage(APPOINTMENTS, shuffled).collect())) == base


def test_rejects_balance_raw_rows(spark):
    raw = _raw(spark)
    staged = stage(APPOINTMENTS, raw).count()
    rejected = rejected_raw_rows(APPOINTMENTS, raw).collect()
    assert staged + len(rejected) == raw.count()
    reasons = sorted(((r["appointment_id"], r["reason"]) for r in rejected), key=repr)
    assert reasons == sorted([(None, "null_key"), ("A1", "superseded"), ("A2", "superseded"),
                              ("A2", "superseded"), ("A3", "superseded"), ("A3", "superseded")],
                             key=repr)


def test_rejects_law_on_odd_tables(spark, odd):
    raw = RawTables.read(spark, odd)
    rejects = staging_rejects(raw).groupBy("table_name").count().collect()
    by_table = {r["table_name"]: r["count"] for r in rejects}
    for entity, df in raw.items():
        assert df.count() == stage(entity, df).count() + by_table.get(entity.raw_table, 0)


def test_blank_key_survives_as_empty_string(spark):
    schema = ("patient_id string, first_name string, last_name string, gender string, "
              "date_of_birth string, contact_number string, address string, "
              "registration_date string, insurance_provider string, insurance_number string, "
              "email string, _loaded_at string, _source_file string")
    rows = [("   ", "ann", "LEE", " f ", "1990-01-02", "555", "1 Elm St", "2020-01-01", "Self-Pay",
             None, " Ann@Mail.Example ", L1, "patients_20240101.csv")]
    out = stage(PATIENTS, spark.createDataFrame(rows, schema)).collect()
    assert [(r["patient_id"], r["first_name"], r["last_name"], r["gender"], r["email"])
            for r in out] == [("", "Ann", "Lee", "F", "ann@mail.example")]


def test_trimmed_keys_give_one_row_per_staged_key(spark):
    rows = stage(APPOINTMENTS, _raw(spark), trim_key=True).collect()
    ids = sorted(r["appointment_id"] for r in rows)
    assert ids == ["A1", "A2", "A3"]


def test_superseded_rows_match_brute_force_with_hot_copy_group(spark):
    from collections import Counter

    from pyspark.sql import functions as F

    from carestar.operators.dedup import dedup_latest, superseded_rows

    # Made-up rows: one key with 23 identical copies, a NULL key, NULL values
    # and two loads of one key.
    rows = ([("K1", "a", L1)] * 23 + [("K1", "a", L2), ("K2", None, L1), ("K2", None, L1),
                                      ("K3", "b", L1), (None, "c", L1), (None, "c", L1)])
    df = spark.createDataFrame(rows, "k string, v string, _loaded_at string").repartition(3)
    kept = dedup_latest(df, "k", "_loaded_at", ["v"])
    got = superseded_rows(df, kept, "k", copies_per_task=5)

    want = Counter(r for r in rows if r[0] is not None)
    for r in kept.collect():
        want[tuple(r)] -= 1
    assert Counter(map(tuple, got.collect())) == +want

    hot = got.where((F.col("k") == "K1") & (F.col("_loaded_at") == L1))
    assert hot.select(F.spark_partition_id()).distinct().count() > 1
