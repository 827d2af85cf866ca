"""Audits of loads, staging losses and facts the declared checks do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.plans.staging import (ENTITIES, LOADED_AT, SOURCE_FILE, RawTables, kept_raw_rows,
                                    rejected_raw_rows)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_counts(raw: RawTables) -> DataFrame:
    """Rows and distinct non-NULL raw keys per raw table and load."""
    parts = [df.groupBy(LOADED_AT, SOURCE_FILE)
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(e.key).alias("keys"))
             .select(F.lit(e.raw_table).alias("table_name"), LOADED_AT, SOURCE_FILE,
                     "rows", "keys")
             for e, df in raw.items()]
    return _union_all(parts)


def staging_rejects(raw: RawTables) -> DataFrame:
    """Raw rows that staging drops, with the reason; raw = staged + rejected."""
    parts = [rejected_raw_rows(e, df).select(
        F.lit(e.raw_table).alias("table_name"), F.col(e.key).alias("raw_key"),
        LOADED_AT, SOURCE_FILE, "reason") for e, df in raw.items()]
    return _union_all(parts)


def parse_failure_counts(raw: RawTables) -> DataFrame:
    """Typed staged values that came out NULL although their kept raw text was not."""
    parts = []
    for e, df in raw.items():
        if not e.typed:
            continue
        kept = kept_raw_rows(e, df)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in e.typed:
            staged_value = F.expr(e.rule_sql(c))
            aggs.append(F.count_if(F.col(c).isNotNull() & staged_value.isNull()).alias(c))
        counts = kept.agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}`" for c in e.typed)
        parts.append(counts.selectExpr(
            f"'{e.model}' AS table_name", f"stack({len(e.typed)}, {stack}) AS (column_name, failures)",
            "rows"))
    out = _union_all(parts)
    return out.select("table_name", "column_name", F.col("failures").cast("bigint"),
                      F.col("rows").cast("bigint"),
                      F.try_divide(F.col("failures").cast("double"),
                                   F.col("rows").cast("double")).alias("failure_rate"))


def bill_patient_consistency(fct_billing: DataFrame, fct_treatments: DataFrame) -> DataFrame:
    """Bills whose patient is NULL or differs from the patient of their treatment's visit."""
    visits = (fct_treatments.where(F.col("patient_id").isNotNull())
              .select(F.col("treatment_id").alias("_t"),
                      F.col("patient_id").alias("visit_patient_id")))
    bills = fct_billing.select("bill_id", "treatment_id",
                               F.col("patient_id").alias("bill_patient_id"))
    joined = bills.join(visits, F.col("treatment_id") == F.col("_t"), "inner")
    mismatch = (F.col("bill_patient_id").isNull() |
                (F.col("bill_patient_id") != F.col("visit_patient_id")))
    return joined.where(mismatch).select("bill_id", "treatment_id", "bill_patient_id",
                                         "visit_patient_id")


def billed_unattended_audit(fct_billing: DataFrame, fct_treatments: DataFrame,
                            fct_appointments: DataFrame) -> DataFrame:
    """Bills reaching a No-show or Cancelled visit through their treatment.

    The visit filter runs first, so only unattended visits enter the joins.
    """
    missed = (fct_appointments.where(F.col("status").isin("No-show", "Cancelled"))
              .select(F.col("appointment_id").alias("_a"), "status"))
    treatments = (fct_treatments.select(F.col("treatment_id").alias("_t"), "appointment_id")
                  .join(missed, F.col("appointment_id") == F.col("_a"), "inner"))
    bills = fct_billing.select("bill_id", "treatment_id", "amount")
    return (bills.join(treatments, F.col("treatment_id") == F.col("_t"), "inner")
            .select("bill_id", "treatment_id", "appointment_id", "status", "amount"))


# Event dates whose first load shows how late rows land, per raw table.
EVENT_DATES = (("appointments", "appointment_date"), ("treatments", "treatment_date"),
               ("billing", "bill_date"), ("patients", "registration_date"))


def late_arrivals(raw: RawTables, late_after_days: int = 30) -> DataFrame:
    """How long after their event date keys first land, per table and event month.

    A key's arrival is its earliest ``_loaded_at``; its event date is the
    staged (kept) row's.  Both sides are one row per raw key, so the join
    never fans out and a key with many corrections costs one row.
    """
    parts = []
    for name, date_col in EVENT_DATES:
        e = ENTITIES[name]
        df = raw.get(name)
        first = (df.where(F.col(e.key).isNotNull()).groupBy(e.key)
                 .agg(F.min(LOADED_AT).alias("_first_load")))
        kept = kept_raw_rows(e, df).select(e.key, F.expr(e.rule_sql(date_col)).alias("_event"))
        lag = F.datediff(F.to_date(F.substring(F.col("_first_load"), 1, 10)), F.col("_event"))
        keyed = kept.join(first, e.key, "inner").withColumn("_lag", lag)
        parts.append(keyed.groupBy(F.year("_event").alias("year"), F.month("_event").alias("month"))
                     .agg(F.count(F.lit(1)).alias("keys"),
                          F.count_if(F.col("_lag") > late_after_days).alias("late_keys"),
                          F.max("_lag").alias("max_lag_days"))
                     .select(F.lit(e.raw_table).alias("table_name"), "year", "month", "keys",
                             "late_keys", "max_lag_days"))
    return _union_all(parts)
