"""Visits to expect per branch and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.lookup import attribute_lookup

#: Weeks before the cutoff that a forecast is learned from.
WEEKS = 8


def visit_forecast(fct_appointments: DataFrame, dim_doctor: DataFrame,
                   cutoff: dt.date | str | None = None, horizon: int = 28) -> DataFrame:
    """Expected and recorded visits per branch for the days after ``cutoff``,
    by default 28 days before the latest visit.

    A weekday's forecast is its mean over the last eight weeks, drawn towards
    the branch's mean over all days as far as the weekdays differ no more than
    chance would make them (James and Stein's rule, with a variance equal to the
    mean, as counts have).  A branch without visits in those weeks gets 0.
    """
    dated = fct_appointments.where("date_key IS NOT NULL")
    last = (dated.agg(F.date_sub(F.max("date_key"), 28)).scalar() if cutoff is None
            else F.lit(str(cutoff)).cast("date"))
    per_doctor = dated.groupBy("doctor_id", "date_key").agg(F.count(F.lit(1)).alias("visits"))
    daily = (per_doctor.join(attribute_lookup(dim_doctor, "doctor_id", ["hospital_branch"]), "doctor_id", "left")
             .groupBy("hospital_branch", "date_key").agg(F.sum("visits").alias("visits")).withColumn("cutoff", last))

    recent = F.col("date_key") > F.date_sub("cutoff", 7 * WEEKS)
    means = F.array(*[F.coalesce(F.sum(F.when(recent & (F.dayofweek("date_key") == day), F.col("visits"))), F.lit(0)) / WEEKS
                      for day in range(1, 8)])
    learned = daily.where("date_key <= cutoff").groupBy("hospital_branch", "cutoff").agg(means.alias("means"))
    mean = F.aggregate("means", F.lit(0.0), lambda total, x: total + x) / 7
    spread = F.aggregate("means", F.lit(0.0), lambda total, x: total + (x - F.col("mean")) * (x - F.col("mean")))
    trust = F.when(F.col("spread") > 0, F.greatest(F.lit(0.0), 1 - 4 * F.col("mean") / WEEKS / F.col("spread"))).otherwise(0.0)
    days = F.explode(F.sequence(F.date_add("cutoff", 1), F.date_add("cutoff", horizon)))
    ahead = (learned.withColumn("mean", mean).withColumn("spread", spread).withColumn("trust", trust)
             .select("hospital_branch", "means", "mean", "trust", days.alias("date_key")))
    weekday = F.element_at("means", F.dayofweek("date_key"))
    expected = ahead.select("hospital_branch", "date_key",
                            (F.col("mean") + F.col("trust") * (weekday - F.col("mean"))).alias("expected_visits"))
    actual = daily.where("date_key > cutoff").select(
        F.col("hospital_branch").alias("branch"), F.col("date_key").alias("day"), "visits")
    return (expected.join(actual, (F.col("date_key") == F.col("day")) & F.col("hospital_branch").eqNullSafe(F.col("branch")), "left")
            .select("hospital_branch", "date_key", F.greatest("expected_visits", F.lit(0.0)).alias("expected_visits"),
                    F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits")))
