"""No-show scores: the split by time, missing values and the error on later visits."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from carestar.plans import jobs
from carestar.plans.no_show import no_show_risk
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_error_on_later_visits(spark, folder):
    path = f"{data_root()}/{folder}"
    scores = jobs.no_show_risk(spark, path).cache()
    visits = jobs._star(spark, path).fct_appointments.cache()
    cutoff = visits.agg(F.date_sub(F.max("date_key"), 90)).first()[0]
    wanted = visits.where(F.col("status").isin("Completed", "No-show", "Scheduled") & (F.col("date_key") >= F.lit(cutoff)))
    assert scores.count() == wanted.count() and not scores.where("no_show_risk IS NULL OR no_show_risk NOT BETWEEN 0 AND 1").count()
    share = visits.where(F.col("status").isin("Completed", "No-show") & (F.col("date_key") < F.lit(cutoff))).agg(F.avg("is_no_show")).first()[0]
    missed = (F.col("status") == "No-show").cast("double")
    error, constant = scores.where("status != 'Scheduled'").agg(
        F.avg((F.col("no_show_risk") - missed) ** 2), F.avg((F.lit(share) - missed) ** 2)).first()
    assert error <= 1.05 * constant


@pytest.fixture()
def clinic(spark):
    """Made-up visits: patient P1 misses every visit, P2 none, and P3 and the details of all are unknown."""
    first = date(2024, 1, 1)
    rows = [(f"A{p}{k}", f"P{p}", None, first + timedelta(days=k), None, None, "No-show" if p == 1 else "Completed", int(p == 1))
            for p in (1, 2) for k in range(60)]
    rows += [(f"B{p}", f"P{p}" if p else None, "D1", date(2024, 6, 1), "09:00:00", "x", "Scheduled", 0) for p in (0, 1, 2, 3)]
    visits = spark.createDataFrame(rows, "appointment_id string, patient_id string, doctor_id string, date_key date, appointment_time string, "
                                         "reason_for_visit string, status string, is_no_show int")
    patients = spark.createDataFrame([], "patient_id string, gender string, insurance_provider string, age int")
    doctors = spark.createDataFrame([], "doctor_id string, specialization string, hospital_branch string")
    return visits, patients, doctors


def test_own_status_does_not_change_a_score(clinic):
    visits, *dims = clinic
    scheduled = {r.appointment_id: r.no_show_risk for r in no_show_risk(visits, *dims).collect()}
    assert set(scheduled) == {"B0", "B1", "B2", "B3"} and scheduled["B1"] > scheduled["B3"] > scheduled["B2"]
    later = F.col("status") == "Scheduled"
    missed = visits.withColumns({"is_no_show": F.when(later, 1).otherwise(F.col("is_no_show")), "status": F.when(later, "No-show").otherwise(F.col("status"))})
    assert {r.appointment_id: r.no_show_risk for r in no_show_risk(missed, *dims).collect()} == pytest.approx(scheduled)


def test_scores_in_a_session_that_observed_metrics(clinic):
    visits, *dims = clinic
    seen = Observation("visits")
    visits.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == visits.count() and no_show_risk(visits, *dims).where("no_show_risk BETWEEN 0 AND 1").count() == 4


def test_nothing_to_learn_from(clinic):
    visits, *dims = clinic
    assert {r.no_show_risk for r in no_show_risk(visits, *dims, cutoff=date(2020, 1, 1)).collect()} == {0.5}
    assert {r.no_show_risk for r in no_show_risk(visits.where("patient_id = 'P1'"), *dims).collect()} == {1.0}
    assert no_show_risk(visits.where("false"), *dims).count() == 0
