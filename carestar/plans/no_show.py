"""How likely patients are to miss their coming visits, to aim reminders and controlled overbooking.

A logistic regression learns from visits with a known outcome before a cutoff
date.  It sees the visit's time and reason, details of patient and doctor, and
how often the patient missed earlier visits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.operators.lookup import star_join
from carestar.session import fresh_run_dir

DECIDED = ("Completed", "No-show")
SCORED = (*DECIDED, "Scheduled")
#: Days before the latest visit at which learning stops.
HELD_BACK = 90
#: Earlier visits that the overall no-show share stands for in a patient's own share.
PRIOR_VISITS = 10
CATEGORIES = ("weekday", "month", "hour", "reason", "specialization", "hospital_branch", "gender", "insurance_provider", "age_band")
NUMBERS = ("earlier_share", "earlier_visits")
HASHED_FEATURES = 1 << 10
PENALTY = 0.01


def _earlier_visits(decided: DataFrame) -> DataFrame:
    """Per patient and day, the patient's decided and missed visits before that day,
    and a last row without a day for all of them.

    Visits are counted per day first, so a patient with very many visits is a
    few rows per year.
    """
    days = decided.groupBy("patient_id", "date_key").agg(F.count(F.lit(1)).alias("n"), F.sum("is_no_show").alias("missed"))
    before = Window.partitionBy("patient_id").orderBy("date_key").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("patient_id", "date_key", F.sum("n").over(before).alias("visits"), F.sum("missed").over(before).alias("misses")).unionByName(
        days.groupBy("patient_id").agg(F.lit(None).cast("date").alias("date_key"), F.sum("n").alias("visits"), F.sum("missed").alias("misses")))


def _with_features(visits: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame, share: float) -> DataFrame:
    """Adds the features; missing values are a category of their own."""
    known = star_join(visits, {
        "patient_id": (dim_patient, "patient_id", ["gender", "insurance_provider", "age"]),
        "doctor_id": (dim_doctor, "doctor_id", ["specialization", "hospital_branch"])})
    seen = F.coalesce("visits", F.lit(0))
    features = {
        "weekday": F.dayofweek("date_key"), "month": F.month("date_key"), "hour": F.substring("appointment_time", 1, 2),
        "reason": F.lower("reason_for_visit"), "age_band": F.floor(F.col("age") / 10),
        "earlier_share": (F.coalesce("misses", F.lit(0)) + share * PRIOR_VISITS) / (seen + PRIOR_VISITS),
        "earlier_visits": F.log1p(seen).cast("double")}
    df = known.withColumns(features)
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CATEGORIES})


def no_show_risk(fct_appointments: DataFrame, dim_patient: DataFrame, dim_doctor: DataFrame,
                 cutoff: dt.date | None = None) -> DataFrame:
    """One row per completed, missed or scheduled visit from ``cutoff`` on:
    appointment_id, patient_id, date_key, status and no_show_risk (0 to 1).

    By default the cutoff lies 90 days before the latest visit.  No visit from
    the cutoff on takes part in learning, so a visit's own status can't change
    its score.  Without visits of both outcomes to learn from, every score is
    the share of missed ones, or a half when there are none at all.

    The model is saved below the shared checkpoint folder and scores as loaded
    from there: a model just trained also holds the session, which can't be sent
    to tasks once the session has observed a query's metrics.
    """
    keys = ["appointment_id", "patient_id", "date_key", "status"]
    if cutoff is None:
        latest = fct_appointments.agg(F.max("date_key")).first()[0]
        cutoff = latest and latest - dt.timedelta(days=HELD_BACK)
    bound = F.lit(cutoff).cast("date")
    decided = fct_appointments.where(F.col("status").isin(*DECIDED) & (F.col("date_key") < bound))
    scored = fct_appointments.where(F.col("status").isin(*SCORED) & (F.col("date_key") >= bound))
    visits, missed = decided.agg(F.count(F.lit(1)), F.coalesce(F.sum("is_no_show"), F.lit(0))).first()
    if missed in (0, visits):
        return scored.select(*keys, F.lit(missed / visits if visits else 0.5).alias("no_show_risk"))

    earlier = _earlier_visits(decided)
    share = missed / visits
    learned = _with_features(decided.join(earlier.where("date_key IS NOT NULL"), ["patient_id", "date_key"], "left"), dim_patient, dim_doctor, share)
    totals = earlier.where("date_key IS NULL").drop("date_key")
    path = fresh_run_dir(learned.sparkSession, "no_show_model")
    Pipeline(stages=[
        FeatureHasher(inputCols=[*CATEGORIES, *NUMBERS], outputCol="features", numFeatures=HASHED_FEATURES),
        LogisticRegression(labelCol="is_no_show", regParam=PENALTY)]).fit(learned).save(path)
    chances = PipelineModel.load(path).transform(_with_features(scored.join(totals, "patient_id", "left"), dim_patient, dim_doctor, share))
    return chances.select(*keys, vector_to_array("probability")[1].alias("no_show_risk"))
