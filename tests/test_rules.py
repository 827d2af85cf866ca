"""Column rules of staging on hand-made values, including malformed text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carestar.functions.dates import exact_age, parse_date, parse_date_sql, parse_time, parse_time_sql
from carestar.functions.numbers import parse_money, parse_money_sql, parse_whole_number, parse_whole_number_sql
from carestar.functions.text import full_name, mask_chars, title_case


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_dates(spark):
    got = _one_column(spark, ["2023-1-5", "01/05/2023", "05-JAN-2023", " 5-jan-2023 ",
                              "2023-02-30", "2023", "2023-01-05 junk", "31/12/2023",
                              "2023-001-05", "\t2023-01-05", "TBD", None, "2024-02-29"],
                      parse_date)
    d = dt.date(2023, 1, 5)
    assert got == [d, d, d, d, None, None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29)]


def test_times(spark):
    got = _one_column(spark, ["8:00:00", "8:00", "08:05:09", "23:59:59", "24:00:00",
                              "7:60:00", "noon", "9.30", " 9:30 ", None, "123:00"], parse_time)
    assert got == ["08:00:00", "08:00:00", "08:05:09", "23:59:59", None, None, None, None,
                   "09:30:00", None, None]


def test_money(spark):
    got = _one_column(spark, ["1.005", "-1.005", "1e3", "1234", "1,000", "$12.00", "bad",
                              "10000000000", "1.2346e+03", " 12.5 ", "\t12", "-120.00",
                              "9999999999.99", None], parse_money)
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("1000.00"), Decimal("1234.00"),
                   None, None, None, None, Decimal("1234.60"), Decimal("12.50"), None,
                   Decimal("-120.00"), Decimal("9999999999.99"), None]


def test_whole_numbers(spark):
    got = _one_column(spark, ["17", "12.5", "1e1", "-3", "ten", "7 yrs", "-12.5",
                              "99999999999", None], parse_whole_number)
    assert got == [17, 13, 10, -3, None, None, -13, None, None]


def test_title_case(spark):
    got = _one_column(spark, ["mARY-jane", "o'neil", "  nguyễn văn ", "JOSÉ", "", None,
                              "ann  lee", "d'souza-smith"], title_case)
    assert got == ["Mary-Jane", "O'neil", "Nguyễn Văn", "José", "", None, "Ann  Lee",
                   "D'souza-Smith"]


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ann", None), ("Ann", "Lee"), (None, "Lee")], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == [None, "Ann Lee", None]


def test_mask_keeps_layout(spark):
    got = _one_column(spark, ["Ab1-é Z", "MB12345678", "x.y@mail.example", "12 中 St", None],
                      mask_chars)
    assert got == ["Xxn-x X", "XXnnnnnnnn", "x.x@xxxx.xxxxxxx", "nn 中 Xx", None]
    # The masked digit 'n' is itself a lower-case letter, so a second pass
    # changes it to 'x' and nothing else.
    again = _one_column(spark, got, mask_chars)
    assert again == [None if g is None else g.replace("n", "x") for g in got]


def test_exact_age(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 12, 31), dt.date(2001, 1, 1)), (dt.date(2000, 2, 29), dt.date(2001, 2, 28)),
         (dt.date(2000, 2, 29), dt.date(2001, 3, 1)), (dt.date(1990, 6, 20), dt.date(2026, 6, 20)),
         (None, dt.date(2026, 6, 20))], "dob date, as_of date")
    got = [r[0] for r in df.select(exact_age(F.col("dob"), F.col("as_of"))).collect()]
    assert got == [0, 0, 1, 36, None]


def test_line_breaks_are_not_trimmed_from_numbers_and_times(spark):
    # Made-up fields with a stray line ending.
    row = spark.createDataFrame([("8:00\r", "12\n", "12.5\r", "2024-01-02\n", "8:00 ", " 12.5")],
                                "t string, n string, m string, d string, t2 string, m2 string")
    found = row.selectExpr(parse_time_sql("t"), parse_whole_number_sql("n"), parse_money_sql("m"), parse_date_sql("d"),
                           parse_time_sql("t2"), f"cast({parse_money_sql('m2')} AS string)").first()
    assert tuple(found) == (None, None, None, None, "08:00:00", "12.50")
