"""KPI queries over the star schema.

Facts are reduced to one row per join key before they meet a dimension, so
every join is between key-unique inputs and a key that holds a large share
of the rows (the walk-in account, a busy doctor) is combined map-side.
Money sums are decimal(22,2), ignore NULL amounts and are NULL only when
every amount is NULL; ratios are doubles and NULL on a zero or NULL base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.dates import day_of_week, exact_age
from carestar.functions.numbers import ratio
from carestar.functions.text import mask_chars
from carestar.operators.aggregates import REVENUE, count_sum, money_sum, one_row, with_share
from carestar.operators.lookup import attribute_lookup

# ---------------------------------------------------------------- treatments


def revenue_by_treatment_type(fct_treatments: DataFrame) -> DataFrame:
    """Sum of cost per treatment type, largest first (NULL revenue last)."""
    return (fct_treatments.groupBy("treatment_type")
            .agg(money_sum("cost").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("treatment_type").asc()))


def treatment_mix(fct_treatments: DataFrame) -> DataFrame:
    """Treatments, share of all treatments and mean cost per type."""
    grouped = (fct_treatments.groupBy("treatment_type")
               .agg(F.count(F.lit(1)).alias("treatments"),
                    ratio(F.sum("cost"), F.count("cost")).alias("avg_cost")))
    return with_share(grouped, "treatments", "share").select(
        "treatment_type", "treatments", "share", "avg_cost")


# -------------------------------------------------------------- appointments


def visits_by_day(fct_appointments: DataFrame) -> DataFrame:
    return (fct_appointments.groupBy("date_key")
            .agg(count_sum("appointment_count").alias("appointments")))


def visits_by_month(fct_appointments: DataFrame) -> DataFrame:
    d = F.col("date_key")
    return (fct_appointments.groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
            .agg(count_sum("appointment_count").alias("appointments")))


def _visits_per_doctor(fct_appointments: DataFrame) -> DataFrame:
    return (fct_appointments.groupBy("doctor_id")
            .agg(count_sum("appointment_count").alias("appointments")))


def visits_by_doctor(fct_appointments: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Appointments per doctor id with the doctor's name (grouped by id, not name)."""
    names = attribute_lookup(dim_doctor, "doctor_id", ["full_name"])
    return (_visits_per_doctor(fct_appointments).join(names, "doctor_id", "left")
            .select("doctor_id", "full_name", "appointments"))


def visits_by_specialization(fct_appointments: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    specs = attribute_lookup(dim_doctor, "doctor_id", ["specialization"])
    return (_visits_per_doctor(fct_appointments).join(specs, "doctor_id", "left")
            .groupBy("specialization")
            .agg(count_sum("appointments").alias("appointments")))


def _status_counts(df: DataFrame, *by: str) -> DataFrame:
    grouped = df.groupBy(*by) if by else df
    out = grouped.agg(count_sum("appointment_count").alias("appointments"),
                      count_sum("is_completed").alias("completed"),
                      count_sum("is_no_show").alias("no_show"),
                      count_sum("is_cancelled").alias("cancelled"))
    base = F.col("appointments")
    return out.select(*by, "appointments", "completed", "no_show", "cancelled",
                      ratio(F.col("completed"), base).alias("completed_rate"),
                      ratio(F.col("no_show"), base).alias("no_show_rate"),
                      ratio(F.col("cancelled"), base).alias("cancelled_rate"))


def appointment_status_rates(fct_appointments: DataFrame) -> DataFrame:
    """Counts and shares of completed, missed and cancelled visits over all visits."""
    return _status_counts(fct_appointments)


def status_rates_by_doctor(fct_appointments: DataFrame) -> DataFrame:
    return _status_counts(fct_appointments, "doctor_id")


def peak_slots(fct_appointments: DataFrame) -> DataFrame:
    """Appointments per weekday (0 = Sunday) and hour of day."""
    hour = F.substring(F.col("appointment_time"), 1, 2).cast("int")
    return (fct_appointments
            .groupBy(day_of_week(F.col("date_key")).cast("int").alias("day_of_week"),
                     hour.alias("hour"))
            .agg(count_sum("appointment_count").alias("appointments")))


def approx_patients_by_month(fct_appointments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct patients per month from a HyperLogLog++ sketch.

    The sketch is a fixed-size partial aggregate, so cost and shuffle stay
    flat however many visits a month holds; ``rsd`` 0.01 keeps the estimate
    well within 5 % of the exact count.
    """
    d = F.col("date_key")
    return (fct_appointments.where(d.isNotNull() & F.col("patient_id").isNotNull())
            .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
            .agg(F.approx_count_distinct("patient_id", rsd).cast("double")
                 .alias("patients_estimate")))


# ------------------------------------------------------------------ patients


def patient_age_distribution(dim_patient: DataFrame) -> DataFrame:
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (dim_patient.groupBy(band.alias("age_band"))
            .agg(F.countDistinct("patient_id").alias("patients")))


def patient_gender_distribution(dim_patient: DataFrame) -> DataFrame:
    grouped = dim_patient.groupBy("gender").agg(F.countDistinct("patient_id").alias("patients"))
    return with_share(grouped, "patients", "share")


def registration_cohorts(dim_patient: DataFrame) -> DataFrame:
    return (dim_patient.groupBy(F.year("registration_date").alias("registration_year"))
            .agg(F.countDistinct("patient_id").alias("patients")))


def patient_exact_age(dim_patient: DataFrame, as_of: str = "2026-06-20") -> DataFrame:
    """Completed years at ``as_of``, independent of the day the job runs."""
    return dim_patient.select(
        "patient_id", "date_of_birth",
        exact_age(F.col("date_of_birth"), F.lit(as_of).cast("date")).alias("age"))


PII_COLUMNS = ("contact_number", "address", "email", "insurance_number")


def mask_patient_pii(dim_patient: DataFrame) -> DataFrame:
    """The patient dimension with contact and insurance details masked."""
    return dim_patient.select(*[mask_chars(c).alias(c) if c in PII_COLUMNS else F.col(c)
                                for c in dim_patient.columns])


# ------------------------------------------------------------------- billing


def overview_cards(fct_appointments: DataFrame, fct_billing: DataFrame) -> DataFrame:
    """Total visits, total billed revenue and no-show rate; each fact aggregated alone."""
    visits = fct_appointments.agg(count_sum("appointment_count").alias("appointments"),
                                  count_sum("is_no_show").alias("_no_show"))
    revenue = fct_billing.agg(money_sum("amount").alias("revenue"))
    row = one_row(visits, revenue)
    return row.select("appointments", "revenue",
                      ratio(F.col("_no_show"), F.col("appointments")).alias("no_show_rate"))


def _year_month(df: DataFrame) -> list:
    d = F.col("date_key")
    return [F.year(d).alias("year"), F.month(d).alias("month")]


def revenue_by_month(fct_billing: DataFrame) -> DataFrame:
    return (fct_billing.groupBy(*_year_month(fct_billing))
            .agg(F.count(F.lit(1)).alias("bills"), money_sum("amount").alias("revenue")))


def receivables_over_time(fct_billing: DataFrame) -> DataFrame:
    """Billed, paid, pending, failed and outstanding (pending + failed) per month."""
    g = (fct_billing.groupBy(*_year_month(fct_billing))
         .agg(money_sum("amount").alias("billed"), money_sum("amount_paid").alias("paid"),
              money_sum("amount_pending").alias("pending"),
              money_sum("amount_failed").alias("failed")))
    both_null = F.col("pending").isNull() & F.col("failed").isNull()
    outstanding = F.when(~both_null, (F.coalesce("pending", F.lit(0)) +
                                      F.coalesce("failed", F.lit(0))).cast(REVENUE))
    return g.withColumn("outstanding", outstanding)


def revenue_vs_peak(fct_billing: DataFrame) -> DataFrame:
    """Each dated month's revenue against the best month (0 at the peak)."""
    monthly = (fct_billing.where(F.col("date_key").isNotNull())
               .groupBy(*_year_month(fct_billing))
               .agg(money_sum("amount").alias("revenue")))
    peak = F.max("revenue").over(Window.partitionBy())
    return (monthly.withColumn("peak_revenue", peak.cast(REVENUE))
            .withColumn("vs_peak", ratio(F.col("revenue"), F.col("peak_revenue")) - 1))


def half_year_change(fct_billing: DataFrame) -> DataFrame:
    d = F.col("date_key")
    amount = F.col("amount")
    g = (fct_billing.where(d.isNotNull()).groupBy(F.year(d).alias("year"))
         .agg(money_sum(F.when(F.month(d) <= 6, amount)).alias("first_half"),
              money_sum(F.when(F.month(d) > 6, amount)).alias("second_half")))
    return g.withColumn("change", ratio(F.col("second_half"), F.col("first_half")) - 1)


def payment_status_mix(fct_billing: DataFrame) -> DataFrame:
    g = (fct_billing.groupBy("payment_status")
         .agg(F.count(F.lit(1)).alias("bills"), money_sum("amount").alias("amount")))
    return with_share(with_share(g, "bills", "bill_share"), "amount", "amount_share")


def payment_method_mix(fct_billing: DataFrame) -> DataFrame:
    g = fct_billing.groupBy("payment_method").agg(F.count(F.lit(1)).alias("bills"))
    return with_share(g, "bills", "share")


def collection_rate(fct_billing: DataFrame) -> DataFrame:
    """Collected and failed shares of the billed amount, by amount."""
    g = fct_billing.agg(money_sum("amount").alias("billed"),
                        money_sum("amount_paid").alias("paid"),
                        money_sum("amount_failed").alias("failed"))
    return g.select("billed", "paid", "failed",
                    ratio(F.col("paid"), F.col("billed")).alias("collection_rate"),
                    ratio(F.col("failed"), F.col("billed")).alias("failure_rate"))


def revenue_per_patient(fct_billing: DataFrame) -> DataFrame:
    """Revenue over distinct billed patients (patients without bills do not count)."""
    g = fct_billing.agg(money_sum("amount").alias("revenue"),
                        F.countDistinct("patient_id").alias("patients"))
    return g.withColumn("revenue_per_patient", ratio(F.col("revenue"), F.col("patients")))


def _revenue_per_billed_patient(fct_billing: DataFrame) -> DataFrame:
    """Per non-NULL patient: revenue and bills, patients with only NULL amounts left out."""
    return (fct_billing.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("bills"))
            .where(F.col("revenue").isNotNull()))


def top_patients_by_revenue(fct_billing: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-billed patients, ties by patient id; rank 1..k."""
    order = [F.col("revenue").desc(), F.col("patient_id").asc()]
    top = _revenue_per_billed_patient(fct_billing).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "patient_id", "revenue", "bills")


def top_patient_concentration(fct_billing: DataFrame, k: int = 10) -> DataFrame:
    """Share of all billed revenue that the k highest-billed patients bring."""
    order = [F.col("revenue").desc(), F.col("patient_id").asc()]
    top = (_revenue_per_billed_patient(fct_billing).orderBy(*order).limit(k)
           .agg(money_sum("revenue").alias("top_revenue")))
    total = fct_billing.agg(money_sum("amount").alias("total_revenue"))
    row = one_row(top, total)
    return row.select(F.lit(k).cast("int").alias("k"), "top_revenue", "total_revenue",
                      ratio(F.col("top_revenue"), F.col("total_revenue")).alias("share"))


def _patient_insurer(dim_patient: DataFrame) -> DataFrame:
    return attribute_lookup(dim_patient, "patient_id", ["insurance_provider"])


def insurer_mix(dim_patient: DataFrame, fct_billing: DataFrame) -> DataFrame:
    """Patients per insurer and the billed amount of those patients."""
    billed = (fct_billing.where(F.col("patient_id").isNotNull())
              .groupBy("patient_id").agg(money_sum("amount").alias("billed")))
    joined = _patient_insurer(dim_patient).join(billed, "patient_id", "left")
    return (joined.groupBy("insurance_provider")
            .agg(F.count("patient_id").alias("patients"),
                 F.coalesce(money_sum("billed"), F.lit(0).cast(REVENUE)).alias("billed")))


def collection_rate_by_insurer(dim_patient: DataFrame, fct_billing: DataFrame) -> DataFrame:
    """Billed, collected and collection rate per insurer of the billed patient."""
    per_patient = (fct_billing.groupBy("patient_id")
                   .agg(money_sum("amount").alias("billed"),
                        money_sum("amount_paid").alias("paid")))
    joined = per_patient.join(_patient_insurer(dim_patient), "patient_id", "left")
    g = (joined.groupBy("insurance_provider")
         .agg(money_sum("billed").alias("billed"), money_sum("paid").alias("paid")))
    return g.withColumn("collection_rate", ratio(F.col("paid"), F.col("billed")))


# ---------------------------------------------------- bills through treatments


def bill_doctor(fct_treatments: DataFrame) -> DataFrame:
    """Per treatment id, the smallest non-NULL doctor of its treatment rows."""
    return (fct_treatments.where(F.col("treatment_id").isNotNull())
            .groupBy("treatment_id").agg(F.min("doctor_id").alias("doctor_id")))


def _bills_per_treatment(fct_billing: DataFrame, *extra: str) -> DataFrame:
    return (fct_billing.groupBy("treatment_id", *extra)
            .agg(F.count(F.lit(1)).alias("bills"), money_sum("amount").alias("revenue")))


def _bills_by_doctor(fct_billing: DataFrame, fct_treatments: DataFrame, *extra: str) -> DataFrame:
    """Bills pre-aggregated per treatment, each given its doctor exactly once."""
    return (_bills_per_treatment(fct_billing, *extra)
            .join(bill_doctor(fct_treatments), "treatment_id", "left"))


def revenue_by_doctor(fct_billing: DataFrame, fct_treatments: DataFrame,
                      dim_doctor: DataFrame) -> DataFrame:
    per_doctor = (_bills_by_doctor(fct_billing, fct_treatments).groupBy("doctor_id")
                  .agg(count_sum("bills").alias("bills"), money_sum("revenue").alias("revenue")))
    names = attribute_lookup(dim_doctor, "doctor_id", ["full_name"])
    return (per_doctor.join(names, "doctor_id", "left")
            .select("doctor_id", "full_name", "bills", "revenue"))


def _with_branch(df: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    branches = attribute_lookup(dim_doctor, "doctor_id", ["hospital_branch"])
    return df.join(branches, "doctor_id", "left")


def branch_revenue_share(fct_billing: DataFrame, fct_treatments: DataFrame,
                         dim_doctor: DataFrame) -> DataFrame:
    per_doctor = (_bills_by_doctor(fct_billing, fct_treatments).groupBy("doctor_id")
                  .agg(money_sum("revenue").alias("revenue")))
    g = (_with_branch(per_doctor, dim_doctor).groupBy("hospital_branch")
         .agg(money_sum("revenue").alias("revenue")))
    return with_share(g, "revenue", "share")


def revenue_per_patient_by_branch(fct_billing: DataFrame, fct_treatments: DataFrame,
                                  dim_doctor: DataFrame) -> DataFrame:
    """Revenue over distinct billed patients per branch; a patient counts in each
    branch that billed them."""
    per_doctor_patient = (_bills_by_doctor(fct_billing, fct_treatments, "patient_id")
                          .groupBy("doctor_id", "patient_id")
                          .agg(money_sum("revenue").alias("revenue")))
    g = (_with_branch(per_doctor_patient, dim_doctor).groupBy("hospital_branch")
         .agg(money_sum("revenue").alias("revenue"),
              F.countDistinct("patient_id").alias("patients")))
    return g.withColumn("revenue_per_patient", ratio(F.col("revenue"), F.col("patients")))


def completed_revenue(fct_billing: DataFrame, fct_treatments: DataFrame,
                      fct_appointments: DataFrame) -> DataFrame:
    """Bills and revenue of bills whose visit was completed, each bill once."""
    completed = (fct_appointments.where(F.col("status") == "Completed")
                 .select("appointment_id"))
    treatments = (fct_treatments.select("treatment_id", "appointment_id")
                  .join(completed, "appointment_id", "left_semi").select("treatment_id"))
    qualifying = _bills_per_treatment(fct_billing).join(treatments, "treatment_id", "left_semi")
    return qualifying.agg(F.coalesce(count_sum("bills"), F.lit(0).cast("bigint")).alias("bills"),
                          money_sum("revenue").alias("revenue"))


def doctor_utilisation(fct_appointments: DataFrame, dim_doctor: DataFrame) -> DataFrame:
    """Appointments per active day of each doctor, against the busiest doctor.

    An active day is a date with at least one appointment of that doctor.
    Rows are one per doctor, so the comparison window covers the roster only.
    """
    visits = fct_appointments.where(F.col("doctor_id").isNotNull() & F.col("date_key").isNotNull())
    per_doctor = (visits.groupBy("doctor_id")
                  .agg(count_sum("appointment_count").alias("appointments"),
                       F.countDistinct("date_key").alias("active_days"))
                  .withColumn("per_active_day", ratio(F.col("appointments"), F.col("active_days"))))
    names = attribute_lookup(dim_doctor, "doctor_id", ["full_name"])
    busiest = F.max("per_active_day").over(Window.partitionBy())
    return (per_doctor.join(names, "doctor_id", "left")
            .withColumn("vs_busiest", ratio(F.col("per_active_day"), busiest))
            .select("doctor_id", "full_name", "appointments", "active_days", "per_active_day",
                    "vs_busiest"))


# The self-pay plan, matched without regard to case.
SELF_PAY = "self-pay"


def revenue_by_payer_type(dim_patient: DataFrame, fct_billing: DataFrame) -> DataFrame:
    """Billed and collected amount for self-pay, insured and unknown payers.

    A bill's payer type follows its patient's insurer (lookup rule): the
    self-pay plan in any letter case, any other insurer, or unknown when the
    patient or insurer
    is missing.  Bills are summed per patient before the lookup join.
    """
    per_patient = (fct_billing.groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("bills"), money_sum("amount").alias("billed"),
                        money_sum("amount_paid").alias("paid")))
    insurer = F.col("insurance_provider")
    payer = (F.when(F.lower(insurer) == SELF_PAY, "self-pay").when(insurer.isNotNull(), "insured")
             .otherwise("unknown"))
    g = (per_patient.join(_patient_insurer(dim_patient), "patient_id", "left")
         .groupBy(payer.alias("payer_type"))
         .agg(count_sum("bills").alias("bills"), money_sum("billed").alias("billed"),
              money_sum("paid").alias("paid")))
    return g.withColumn("collection_rate", ratio(F.col("paid"), F.col("billed")))
