"""Loading CSV files directly gives the same raw rows as parsing their lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carestar.plans.pipeline import ingest_raw_extracts
from carestar.plans.staging import ENTITIES
from carestar.sources.csv_files import file_header, list_files, load_csv_extracts, raw_rows_from_files
from carestar.sources.layers import Warehouse

STAMP = "2026-06-20T06:00:00.000000+00:00"


def _write_files(lines, folder):
    files: dict[str, list[tuple[int, str]]] = {}
    for name, number, text in lines:
        files.setdefault(name, []).append((number, text))
    os.makedirs(folder, exist_ok=True)
    for name, rows in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(text for _, text in sorted(rows)) + "\n")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_folder_matches_line_ingest(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    landing = f"{scratch}/landing"
    _write_files([tuple(r) for r in lines.collect()], landing)
    assert len(list_files(spark, landing)) == lines.select("file_name").distinct().count()
    from_files = Warehouse(spark, f"{scratch}/a")
    report = load_csv_extracts(from_files, landing, STAMP)
    from_lines = Warehouse(spark, f"{scratch}/b")
    expected = ingest_raw_extracts(from_lines, lines, STAMP)
    assert _rows(report.select(*expected.columns)) == _rows(expected)
    for e in ENTITIES.values():
        assert _rows(from_files.table("raw", e.raw_table)) == _rows(from_lines.table("raw", e.raw_table))


def test_header_order_and_tokens(spark, scratch):
    landing = f"{scratch}/landing"
    # Made-up extracts: the second file lists its columns in another order.
    _write_files([
        ("doctors_001_01.csv", 1, "doctor_id,first_name,last_name"),
        ("doctors_001_01.csv", 2, 'D1,Ann,"Lee, Jr"'),
        ("doctors_002_01.csv", 1, "DOCTOR_ID,LAST_NAME,FIRST_NAME"),
        ("doctors_002_01.csv", 2, "D2,Kim,NA"),
        ("doctors_002_01.csv", 3, "D3, NA,"),
    ], landing)
    wh = Warehouse(spark, f"{scratch}/wh")
    load_csv_extracts(wh, landing, STAMP)
    got = _rows(wh.table("raw", "raw_doctors").select("doctor_id", "first_name", "last_name",
                                                      "email", "_source_file"))
    assert got == sorted([("D1", "Ann", "Lee, Jr", None, "doctors_001_01.csv"),
                          ("D2", None, "Kim", None, "doctors_002_01.csv"),
                          ("D3", None, " NA", None, "doctors_002_01.csv")], key=repr)
    assert wh.table("raw", "raw_doctors").where(F.col("_loaded_at") != STAMP).count() == 0


def test_unknown_entity_fails(spark, scratch):
    landing = f"{scratch}/landing"
    # Made-up file of an entity the warehouse does not know.
    _write_files([("visitors_001_01.csv", 1, "id"), ("visitors_001_01.csv", 2, "1")], landing)
    with pytest.raises(ValueError):
        load_csv_extracts(Warehouse(spark, f"{scratch}/wh"), landing, STAMP)


def test_line_breaks_spaces_and_files_without_records(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # Made-up extracts: line breaks and quotes inside fields, a line of spaces, only a header, surplus and missing fields.
    files = {"doctors_a.csv": 'doctor_id,first_name,email\r\nD1,"Ann\nMarie ""M""",a\r\n  \r\n\r\nD2,"x, y",NULL,surplus\r\n',
             "doctors_b.csv": "doctor_id,first_name\n", "doctors_c.csv": "\ufeffEmail,Doctor_ID,,Unknown\nm@x.org,007,ignored,1\nnone\n",
             "billing_1.csv": 'bill_id,amount\nB1,"1,5\r\n"'}
    for name, text in files.items():
        with open(f"{landing}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    wh = Warehouse(spark, f"{scratch}/wh")
    report = load_csv_extracts(wh, landing, STAMP, expected=files)
    assert _rows(report) == _rows(spark.createDataFrame(
        [("raw_doctors", "doctors_a.csv", 3, 18), ("raw_doctors", "doctors_b.csv", 0, 0), ("raw_doctors", "doctors_c.csv", 2, 13),
         ("raw_billing", "billing_1.csv", 1, 5)], "a string, b string, c long, d long"))
    found = wh.table("raw", "raw_doctors").select("doctor_id", "first_name", "email", "_source_file")
    assert _rows(found) == sorted([
        ("D1", 'Ann\nMarie "M"', "a", "doctors_a.csv"), ("  ", None, None, "doctors_a.csv"), ("D2", "x, y", None, "doctors_a.csv"),
        ("007", None, "m@x.org", "doctors_c.csv"), (None, None, "none", "doctors_c.csv")], key=repr)
    assert wh.table("raw", "raw_billing").first().amount == "1,5\r\n"


def test_scans_follow_headers_not_files(spark, scratch):
    landing = f"{scratch}/landing"
    # Made-up extracts with two different headers.
    _write_files([(f"doctors_{k}.csv", n, text) for k in range(12)
                  for n, text in [(1, "doctor_id,email" if k % 2 else "email,doctor_id"), (2, f"{k},{k}")]], landing)
    headers = {os.path.basename(p): file_header(spark, p) for p in list_files(spark, landing)}
    rows = raw_rows_from_files(spark, landing, headers, ENTITIES["doctors"], STAMP)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
    assert sorted(int(r.doctor_id) for r in rows.collect()) == list(range(12))


def test_missing_or_unreadable_files_fail_before_writing(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    landing = f"{scratch}/landing"
    _write_files([("doctors_1.csv", 1, "doctor_id"), ("doctors_1.csv", 2, "D1")], landing)
    with pytest.raises(FileNotFoundError, match="doctors_2.csv"):
        load_csv_extracts(wh, landing, STAMP, expected=["doctors_1.csv", "doctors_2.csv"])
    # Made-up damaged files: empty, without the key column, with a repeated name.
    for text in ("", "email\nx", "doctor_id,email,EMAIL\nD1,x,y"):
        with open(f"{landing}/doctors_3.csv", "w", encoding="utf-8") as fh:
            fh.write(text)
        with pytest.raises(ValueError, match="doctors_3.csv"):
            load_csv_extracts(wh, landing, STAMP)
    assert not os.path.exists(f"{scratch}/wh/raw/raw_doctors")
