"""A small hospital whose figures can be worked out by hand.  All records are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from carestar.plans.staging import ENTITIES

LOADED = "2024-07-01T06:00:00.000000+00:00"

ROWS = {
    "patients": [
        ("P1", "ann", "lee", "F", "1990-01-01", "5550100001", "1 Elm St", "2023-01-10", "North", "MB1", "ANN@x.org"),
        ("P2", "bob", "ray", "M", "1958-12-31", "5550100002", "2 Elm St", "2023-02-10", "North", "MB2", "bob@x.org"),
        ("P3", "cy", None, "M", None, None, None, "2024-03-10", "Self-Pay", None, None)],
    "doctors": [
        ("D1", "eve", "fox", "Cardiology", "1", "10", "East", "e@x.org"),
        ("D2", "gus", "hill", "Oncology", "2", "20", "West", "g@x.org")],
    # 2024-01-01 is a Monday.
    "appointments": [
        ("A1", "P1", "D1", "2024-01-01", "9:00", "Checkup", "Completed"), ("A2", "P1", "D1", "2024-01-01", "9:30", "Checkup", "No-show"),
        ("A3", "P2", "D2", "2024-02-05", "10:00", "Checkup", "Cancelled"), ("A4", "P2", "D1", "2024-07-01", "9:00", "Checkup", "Completed"),
        ("A5", "P9", "D9", "2024-07-02", None, "Checkup", None)],
    "treatments": [
        ("T1", "A1", "ECG", None, "100", "2024-01-01"), ("T2", "A1", "MRI Scan", None, "300", "2024-01-02"),
        ("T3", "A3", "ECG", None, "50", "2024-02-05"), ("T4", "A4", "ECG", None, "bad", "2024-07-01"), ("T5", "A8", "MRI Scan", None, "20", "2024-07-02")],
    "billing": [
        ("B1", "P1", "T1", "2024-01-05", "100", "Cash", "Paid"), ("B2", "P1", "T2", "2024-01-06", "300", "Insurance", "Pending"),
        ("B3", "P2", "T3", "2024-02-06", "50", "Insurance", "Failed"), ("B4", "P2", "T4", "2024-07-02", "150", "Cash", "Paid"),
        ("B5", None, "T8", "2024-07-03", "-100", "Check", "Refunded"), ("B5 ", "P1", None, None, None, None, None)],
}


def write(spark: SparkSession, folder: str) -> None:
    """The raw tables of the hospital as Parquet files."""
    for name, rows in ROWS.items():
        e = ENTITIES[name]
        schema = ", ".join(f"{c} string" for c in [*e.columns, "_loaded_at", "_source_file"])
        spark.createDataFrame([(*row, LOADED, f"{name}.csv") for row in rows], schema).coalesce(1).write.parquet(f"{folder}/{e.raw_table}.parquet")
