"""Parsing landed CSV lines, checked against Python's csv module."""

from __future__ import annotations

import csv

import pytest

from carestar.sources.extracts import LINE_SCHEMA, NULL_TOKENS, extract_parse


def brute_force_parse(rows):
    """Reference parse: one file at a time with the csv module."""
    files: dict[str, list[tuple[int, str]]] = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    out = set()
    for f, lines in files.items():
        lines.sort()
        header = None
        for n, line in lines:
            if n == 1:
                header = [h.lower() for h in next(csv.reader([line]))]
        for n, line in lines:
            if n == 1 or line == "":
                continue
            fields = next(csv.reader([line]))
            for i, name in enumerate(header):
                value = fields[i] if i < len(fields) else None
                if value is not None and value in NULL_TOKENS:
                    value = None
                out.add((f, n, name, value))
    return out


# Made-up lines: quoted commas and quotes, tokens, look-alikes, short and long
# records, an empty line and a header in another order and case.
LINES = [
    ("patients_001_01.csv", 1, "PATIENT_ID,Last_Name,first_name,address"),
    ("patients_001_01.csv", 2, 'P1,"O\'neil, Jr",ann,"12 ""Elm"" St, Apt 1"'),
    ("patients_001_01.csv", 3, "P2,NA, NA,none"),
    ("patients_001_01.csv", 4, "P3,N.A.,-,#N/A"),
    ("patients_001_01.csv", 5, ""),
    ("patients_001_01.csv", 6, "P4,Lee"),
    ("patients_001_01.csv", 7, "P5,Kim,bo,1 Main St,surplus"),
    ("patients_001_01.csv", 8, '007,"",<NA>,null'),
    ("doctors_001_01.csv", 3, "D2,Mia"),
    ("doctors_001_01.csv", 1, "doctor_id,first_name"),
    ("doctors_001_01.csv", 2, '"D1","Zoë"'),
]


def test_parse_handmade_lines(spark):
    got = {tuple(r) for r in extract_parse(spark.createDataFrame(LINES, LINE_SCHEMA)).collect()}
    assert got == brute_force_parse(LINES)
    assert ("patients_001_01.csv", 2, "address", '12 "Elm" St, Apt 1') in got
    assert ("patients_001_01.csv", 3, "first_name", " NA") in got
    assert ("patients_001_01.csv", 6, "address", None) in got
    assert ("patients_001_01.csv", 8, "patient_id", "007") in got


def test_parse_landed_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    got = {tuple(r) for r in extract_parse(lines).collect()}
    assert got == brute_force_parse([tuple(r) for r in lines.collect()])


# Made-up files: a blank header name, a repeated one and a file without a header.
def test_blank_header_name_keeps_later_columns_in_place(spark):
    lines = [("doctors_1.csv", 1, "doctor_id,,first_name"), ("doctors_1.csv", 2, "D1,junk,Ann")]
    got = {(r.column_name, r.value) for r in extract_parse(spark.createDataFrame(lines, LINE_SCHEMA)).collect()}
    assert got == {("doctor_id", "D1"), ("first_name", "Ann")}


@pytest.mark.parametrize("header", [[("doctors_2.csv", 1, "doctor_id,email,EMAIL")], []])
def test_unusable_header_names_the_file(spark, header):
    lines = spark.createDataFrame([*header, ("doctors_2.csv", 2, "D1,a,b")], LINE_SCHEMA)
    with pytest.raises(Exception, match="doctors_2.csv"):
        extract_parse(lines).collect()
