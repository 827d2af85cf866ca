"""Lists to act on: unpaid bills, treatments billed wrongly, and patients who stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.numbers import ratio
from carestar.operators.aggregates import REVENUE, money_sum
from carestar.plans.marts import MONEY

OPEN_STATUSES = ("Pending", "Failed")
#: Columns of the age bands with their first and last day.
AGE_BANDS = {"days_0_30": (0, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "days_over_90": (91, None)}


def _sum_where(condition: Column) -> Column:
    """Sum of the amounts that meet the condition, 0.00 when none does."""
    return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast(REVENUE)


def receivables_aging(fct_billing: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Pending and failed amounts per patient by age of the bill on ``as_of``,
    by default the latest bill date.  Bills dated later are left out."""
    day = fct_billing.agg(F.max("date_key")).scalar() if as_of is None else F.lit(str(as_of)).cast("date")
    bills = (fct_billing.where(F.col("payment_status").isin(*OPEN_STATUSES))
             .select("patient_id", "payment_status", "amount", "date_key"))
    aged = bills.withColumn("days", F.datediff(day, "date_key")).where("days IS NULL OR days >= 0")
    bands = [_sum_where((F.col("days") >= first) & (F.lit(True) if last is None else F.col("days") <= last)).alias(name)
             for name, (first, last) in AGE_BANDS.items()]
    return aged.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("open_bills"), _sum_where(F.col("payment_status") == "Pending").alias("pending"),
        _sum_where(F.col("payment_status") == "Failed").alias("failed"), _sum_where(F.lit(True)).alias("outstanding"),
        *bands, _sum_where(F.col("date_key").isNull()).alias("undated"), F.min("date_key").alias("oldest_date"))


def charge_reconciliation(treatments: DataFrame, billing: DataFrame) -> DataFrame:
    """Each treatment's cost against the sum of its bills, with the outcome:
    no_treatment, unbilled, unknown, short, matched or over.

    Both sides are reduced to one row per treatment before they meet, so a
    treatment with many bills costs no more than any other.
    """
    costs = treatments.groupBy("treatment_id").agg(F.min("cost").alias("cost")).withColumn("treated", F.lit(True))
    bills = (billing.groupBy("treatment_id", "bill_id").agg(F.min("amount").alias("amount"))
             .groupBy("treatment_id").agg(F.count(F.lit(1)).alias("bills"), money_sum("amount").alias("billed"),
                                          F.count_if(F.col("amount").isNull()).alias("unknown"))
             .withColumnRenamed("treatment_id", "billed_id"))
    both = costs.join(bills, F.col("treatment_id").eqNullSafe(F.col("billed_id")), "full")
    difference = (F.col("billed") - F.col("cost")).cast(REVENUE)
    outcome = (F.when(F.col("treated").isNull(), "no_treatment").when(F.col("bills").isNull(), "unbilled")
               .when(F.col("cost").isNull() | (F.col("unknown") > 0), "unknown")
               .when(difference < 0, "short").when(difference == 0, "matched").otherwise("over"))
    return both.select(F.coalesce("treatment_id", "billed_id").alias("treatment_id"), F.col("cost").cast(MONEY).alias("cost"),
                       F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills"), "billed",
                       difference.alias("difference"), outcome.alias("outcome"))


def cohort_retention(dim_patient: DataFrame, fct_appointments: DataFrame) -> DataFrame:
    """How many patients of each registration month complete a visit in the months after."""
    month = {c: F.trunc(c, "month") for c in ("registration_date", "date_key")}
    patients = (dim_patient.where("registration_date IS NOT NULL AND patient_id IS NOT NULL").groupBy("patient_id")
                .agg(F.min(month["registration_date"]).alias("cohort_month")))
    sizes = patients.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # Distinct before the join: a patient with many visits sends one row per month.
    attended = fct_appointments.where("status = 'Completed' AND date_key IS NOT NULL").select(
        "patient_id", month["date_key"].alias("visit_month")).distinct()
    months = F.months_between("visit_month", "cohort_month").cast("int")
    followed = (attended.join(patients, "patient_id").where(F.col("visit_month") >= F.col("cohort_month"))
                .groupBy("cohort_month", months.alias("months_since")).agg(F.count(F.lit(1)).alias("attending")))
    return followed.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "attending", ratio(F.col("attending"), F.col("cohort_size")).alias("retention"))


def unusual_charges(treatments: DataFrame, k: float = 3) -> DataFrame:
    """Treatments whose cost lies more than ``k`` quartile distances outside the
    quartiles of their type, whatever its case.

    Costs are counted in cents, which keeps the limits exact, and equal costs
    are counted before the quartiles are taken, so a type holds one value per
    price and not per treatment.
    """
    priced = treatments.where("cost IS NOT NULL").select(
        "treatment_id", "appointment_id", "treatment_type", "cost",
        F.lower("treatment_type").alias("kind"), (F.col("cost") * 100).cast("bigint").alias("cents"))
    quartiles = (priced.groupBy("kind", "cents").agg(F.count(F.lit(1)).alias("n")).groupBy("kind")
                 .agg(F.percentile("cents", [0.25, 0.75], F.col("n")).alias("q")))
    low, high = F.col("q")[0], F.col("q")[1]
    limits = quartiles.select(F.col("kind").alias("of"), (low - k * (high - low)).alias("low"), (high + k * (high - low)).alias("high"))
    return (priced.join(limits, F.col("kind").eqNullSafe(F.col("of"))).where("cents < low OR cents > high")
            .select("treatment_id", "appointment_id", "treatment_type", "cost",
                    (F.col("low") / 100).alias("low"), (F.col("high") / 100).alias("high")))
