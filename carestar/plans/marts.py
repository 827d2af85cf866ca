"""Star schema: patient, doctor and date dimensions; appointment, treatment and bill facts.

No mart reads another mart; each is a projection of staging, and only the
treatment fact joins (to the appointment for its patient and doctor).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.dates import age_years
from carestar.functions.text import full_name
from carestar.operators.calendar import calendar_attributes, date_bounds, date_spine
from carestar.plans.staging import Staged

DEFAULT_AS_OF = dt.date(2026, 6, 20)

MONEY = "decimal(12,2)"


def _as_of(as_of: dt.date | str | None) -> Column:
    value = DEFAULT_AS_OF if as_of is None else as_of
    return F.lit(str(value)).cast("date")


def dim_patient(patients: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Staged patients plus ``full_name`` and ``age`` at ``as_of`` in year boundaries."""
    return patients.select(
        "patient_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "gender", "date_of_birth",
        age_years(F.col("date_of_birth"), _as_of(as_of)).cast("int").alias("age"),
        "address", "contact_number", "email", "insurance_provider", "insurance_number",
        "registration_date",
    )


def dim_doctor(doctors: DataFrame) -> DataFrame:
    """Staged doctors plus ``full_name``."""
    return doctors.select(
        "doctor_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        "specialization", "hospital_branch", "years_experience", "phone_number", "email",
    )


def dim_date(appointments: DataFrame, treatments: DataFrame, billing: DataFrame,
             patients: DataFrame) -> DataFrame:
    """Gap-free calendar over visit, treatment, bill and registration dates.

    Each source reduces to its own minimum and maximum before the four rows
    combine, so no date column is moved across the cluster.
    """
    partial = (date_bounds(appointments.select(F.col("appointment_date").alias("d")))
               .unionByName(date_bounds(treatments.select(F.col("treatment_date").alias("d"))))
               .unionByName(date_bounds(billing.select(F.col("bill_date").alias("d"))))
               .unionByName(date_bounds(patients.select(F.col("registration_date").alias("d")))))
    bounds = partial.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return calendar_attributes(date_spine(bounds))


def status_flag(status: Column, value: str) -> Column:
    """1 when ``status`` equals ``value`` exactly, else 0 (NULL included)."""
    return F.when(status == value, 1).otherwise(0)


def fct_appointments(appointments: DataFrame) -> DataFrame:
    status = F.col("status")
    return appointments.select(
        "appointment_id", "patient_id", "doctor_id",
        F.col("appointment_date").alias("date_key"),
        "appointment_time", "reason_for_visit", "status",
        status_flag(status, "Completed").alias("is_completed"),
        status_flag(status, "No-show").alias("is_no_show"),
        status_flag(status, "Cancelled").alias("is_cancelled"),
        F.lit(1).alias("appointment_count"),
    )


def fct_treatments(treatments: DataFrame, appointments: DataFrame) -> DataFrame:
    """Each staged treatment with the patient and doctor of every staged
    appointment holding its ``appointment_id``; orphans keep NULLs.

    A left join, not a lookup: an appointment id held by two staged
    appointments (raw keys that differ only by padding) yields two rows.
    """
    visits = appointments.select(
        F.col("appointment_id").alias("_visit_id"), "patient_id", "doctor_id")
    joined = treatments.join(visits, treatments["appointment_id"] == visits["_visit_id"], "left")
    return joined.select(
        "treatment_id", "appointment_id", "patient_id", "doctor_id",
        F.col("treatment_date").alias("date_key"),
        "treatment_type", "description", "cost",
    )


def split_amount(status: Column, amount: Column, value: str) -> Column:
    """``amount`` when ``status`` equals ``value`` exactly, else 0.00."""
    return F.when(status == value, amount).otherwise(F.lit(0).cast(MONEY)).cast(MONEY)


def fct_billing(billing: DataFrame) -> DataFrame:
    status, amount = F.col("payment_status"), F.col("amount")
    return billing.select(
        "bill_id", "patient_id", "treatment_id",
        F.col("bill_date").alias("date_key"),
        "amount", "payment_method", "payment_status",
        split_amount(status, amount, "Paid").alias("amount_paid"),
        split_amount(status, amount, "Pending").alias("amount_pending"),
        split_amount(status, amount, "Failed").alias("amount_failed"),
    )


@dataclass(frozen=True)
class Star:
    """The six marts."""

    dim_patient: DataFrame
    dim_doctor: DataFrame
    dim_date: DataFrame
    fct_appointments: DataFrame
    fct_treatments: DataFrame
    fct_billing: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def build_star(staged: Staged, as_of: dt.date | str | None = None) -> Star:
    return Star(
        dim_patient=dim_patient(staged.patients, as_of),
        dim_doctor=dim_doctor(staged.doctors),
        dim_date=dim_date(staged.appointments, staged.treatments, staged.billing,
                          staged.patients),
        fct_appointments=fct_appointments(staged.appointments),
        fct_treatments=fct_treatments(staged.treatments, staged.appointments),
        fct_billing=fct_billing(staged.billing),
    )
