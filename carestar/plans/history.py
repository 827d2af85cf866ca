"""Models that follow a record through its loads, where staging keeps only the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.aggregates import money_sum
from carestar.operators.versions import validity_periods, winner_of_each_load, with_change_flag
from carestar.plans.staging import BILLING, LOADED_AT, PATIENTS, Entity

RAW_KEY = "__raw_key"


def staged_loads(entity: Entity, raw: DataFrame) -> DataFrame:
    """What staging would keep of each load: its columns, the load instant and the raw key."""
    kept = winner_of_each_load(raw, entity.key, LOADED_AT, entity.tiebreak)
    return kept.selectExpr(*entity.projection(), LOADED_AT, f"`{entity.key}` AS {RAW_KEY}")


def dim_patient_history(raw_patients: DataFrame) -> DataFrame:
    """Every version of a patient's details, so that figures of the past can use
    the insurer and address of their time.

    A load that repeats the details of the load before adds no version; details
    that return after a change do.  The current versions are the rows of the
    staged patients.
    """
    loads = staged_loads(PATIENTS, raw_patients)
    return validity_periods(loads, RAW_KEY, LOADED_AT, PATIENTS.columns).select(
        *PATIENTS.columns, "valid_from", "valid_to", "is_current")


def payment_recovery(raw_billing: DataFrame) -> DataFrame:
    """Bills by their first and latest payment status, with the mean number of
    days from the first load to the one since which the latest status holds."""
    loads = with_change_flag(staged_loads(BILLING, raw_billing), RAW_KEY, LOADED_AT, ["payment_status"], "changed")
    bills = loads.groupBy(RAW_KEY).agg(
        F.min_by("payment_status", LOADED_AT).alias("first_status"),
        F.max_by("payment_status", LOADED_AT).alias("last_status"),
        F.max_by("amount", LOADED_AT).alias("amount"),
        F.min(LOADED_AT).alias("first_load"),
        F.max(F.when(F.col("changed"), F.col(LOADED_AT))).alias("since"))
    day = {c: F.to_date(F.substring(c, 1, 10)) for c in ("first_load", "since")}
    return bills.groupBy("first_status", "last_status").agg(
        F.count(F.lit(1)).alias("bills"), money_sum("amount").alias("amount"),
        F.avg(F.datediff(day["since"], day["first_load"])).alias("mean_days"))
