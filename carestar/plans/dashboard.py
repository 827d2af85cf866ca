"""The KPI dashboard: six tabs of tiles computed from the marts.

Tabs are overview, finance, operations, clinical, patients and
recommendations.  Every tile is a small aggregate; together they are returned
as one long table (tab, tile, label, value) that a BI tool can pivot, and that
can be published as one table so the dashboard reads a single consistent
snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.plans import kpis
from carestar.plans.marts import Star

TILE_SCHEMA = "tab string, tile string, label string, value double"


def _tiles(df: DataFrame, label: Column | str | None, *tiles: tuple) -> DataFrame:
    """All tiles of one KPI, which is computed once: (tab, tile, value column)
    each, and a condition where only some rows belong to the tile."""
    name = F.lit(None) if label is None else F.col(label) if isinstance(label, str) else label
    rows = []
    for tab, tile, value, *condition in tiles:
        row = F.struct(F.lit(tab).alias("tab"), F.lit(tile).alias("tile"), name.cast("string").alias("label"),
                       F.col(value).cast("double").alias("value"))
        rows.append(F.when(condition[0], row) if condition else row)
    return df.select(F.inline(F.array_compact(F.array(*rows))))


def _ym(df: DataFrame) -> Column:
    """Year and month; rows without a date have a label of their own, so that months add up to the totals."""
    return F.when(F.col("year").isNull(), "undated").otherwise(F.format_string("%04d-%02d", F.col("year"), F.col("month")))


def dashboard_tiles(star: Star, top_k: int = 10) -> DataFrame:
    """All tiles of the six tabs as (tab, tile, label, value)."""
    a, t, b = star.fct_appointments, star.fct_treatments, star.fct_billing
    # One row per branch, so ranking them takes one small task.
    largest = Window.partitionBy().orderBy(F.col("share").desc_nulls_last())
    branches = kpis.branch_revenue_share(b, t, star.dim_doctor).withColumn("rank", F.row_number().over(largest))
    monthly, vs_peak, open_amounts, visits = (kpis.revenue_by_month(b), kpis.revenue_vs_peak(b), kpis.receivables_over_time(b), kpis.visits_by_month(a))
    parts = [
        _tiles(kpis.overview_cards(a, b), None, ("overview", "appointments", "appointments"), ("overview", "revenue", "revenue"),
               ("overview", "no_show_rate", "no_show_rate")),
        _tiles(monthly, _ym(monthly), ("finance", "revenue_by_month", "revenue")),
        _tiles(open_amounts, _ym(open_amounts), ("finance", "outstanding_by_month", "outstanding")),
        _tiles(kpis.payment_status_mix(b), "payment_status", ("finance", "amount_by_payment_status", "amount")),
        _tiles(kpis.payment_method_mix(b), "payment_method", ("finance", "bills_by_payment_method", "bills")),
        _tiles(kpis.collection_rate(b), None, ("finance", "collection_rate", "collection_rate"), ("finance", "failure_rate", "failure_rate"),
               ("recommendations", "collection_rate", "collection_rate")),
        _tiles(branches, "hospital_branch", ("finance", "branch_revenue_share", "share"),
               ("recommendations", "largest_branch_share", "share", F.col("rank") == 1)),
        _tiles(kpis.revenue_by_doctor(b, t, star.dim_doctor), "doctor_id", ("finance", "revenue_by_doctor", "revenue")),
        _tiles(visits, _ym(visits), ("operations", "visits_by_month", "appointments")),
        _tiles(kpis.visits_by_specialization(a, star.dim_doctor), "specialization", ("operations", "visits_by_specialization", "appointments")),
        _tiles(kpis.visits_by_doctor(a, star.dim_doctor), "doctor_id", ("operations", "visits_by_doctor", "appointments")),
        _tiles(kpis.appointment_status_rates(a), None, ("operations", "no_show_rate", "no_show_rate"),
               ("operations", "cancelled_rate", "cancelled_rate"), ("recommendations", "no_show_rate", "no_show_rate")),
        _tiles(kpis.peak_slots(a), F.format_string("%s@%s", F.col("day_of_week"), F.col("hour")),
               ("operations", "visits_by_weekday_hour", "appointments")),
        _tiles(kpis.treatment_mix(t), "treatment_type", ("clinical", "treatments_by_type", "treatments"), ("clinical", "avg_cost_by_type", "avg_cost")),
        _tiles(kpis.revenue_by_treatment_type(t), "treatment_type", ("clinical", "revenue_by_type", "revenue")),
        _tiles(kpis.patient_age_distribution(star.dim_patient), "age_band", ("patients", "patients_by_age_band", "patients")),
        _tiles(kpis.patient_gender_distribution(star.dim_patient), "gender", ("patients", "patients_by_gender", "patients")),
        _tiles(kpis.insurer_mix(star.dim_patient, b), "insurance_provider", ("patients", "billed_by_insurer", "billed")),
        _tiles(kpis.registration_cohorts(star.dim_patient), "registration_year", ("patients", "patients_by_cohort", "patients")),
        _tiles(kpis.revenue_per_patient(b), None, ("patients", "revenue_per_patient", "revenue_per_patient")),
        _tiles(vs_peak, _ym(vs_peak), ("recommendations", "revenue_vs_peak", "vs_peak")),
        _tiles(kpis.half_year_change(b), "year", ("recommendations", "second_half_change", "change")),
        _tiles(kpis.top_patient_concentration(b, top_k), None, ("recommendations", "top_patient_share", "share")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
