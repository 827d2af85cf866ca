"""Every figure of a small hospital, worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from carestar.plans import jobs
from tests import clinic
from tests.compare import normalise, spark_rows

EXPECTED = {
    "revenue_by_treatment_type": [("MRI Scan", 320.0), ("ECG", 150.0)],
    # The unreadable cost of T4 counts as a treatment, but not in the mean.
    "treatment_mix": [("MRI Scan", 2, 0.4, 160.0), ("ECG", 3, 0.6, 75.0)],
    # One of five visits is a no-show; visits with other or no status count too.
    "overview_cards": [(5, 500.0, 0.2)],
    "appointment_status_rates": [(5, 2, 1, 1, 0.4, 0.2, 0.2)],
    "visits_by_day": [(date(2024, 1, 1), 2), (date(2024, 2, 5), 1), (date(2024, 7, 1), 1), (date(2024, 7, 2), 1)],
    "visits_by_month": [(2024, 1, 2), (2024, 2, 1), (2024, 7, 2)],
    "visits_by_specialization": [("Cardiology", 3), ("Oncology", 1), (None, 1)],
    "visits_by_doctor": [("D1", "Eve Fox", 3), ("D2", "Gus Hill", 1), ("D9", None, 1)],
    "peak_slots": [(1, 9, 3), (1, 10, 1), (2, None, 1)],
    "revenue_by_month": [(2024, 1, 2, 400.0), (2024, 2, 1, 50.0), (2024, 7, 2, 50.0), (None, None, 1, None)],
    "receivables_over_time": [(2024, 1, 400.0, 100.0, 300.0, 0.0, 300.0), (2024, 2, 50.0, 0.0, 0.0, 50.0, 50.0),
                              (2024, 7, 50.0, 150.0, 0.0, 0.0, 0.0), (None, None, None, 0.0, 0.0, 0.0, 0.0)],
    "payment_status_mix": [("Paid", 2, 250.0, 2 / 6, 0.5), ("Pending", 1, 300.0, 1 / 6, 0.6), ("Failed", 1, 50.0, 1 / 6, 0.1),
                           ("Refunded", 1, -100.0, 1 / 6, -0.2), (None, 1, None, 1 / 6, None)],
    "payment_method_mix": [("Cash", 2, 2 / 6), ("Insurance", 2, 2 / 6), ("Check", 1, 1 / 6), (None, 1, 1 / 6)],
    "collection_rate": [(500.0, 250.0, 50.0, 0.5, 0.1)],
    # B5 belongs to an unknown treatment and so to no doctor.
    "revenue_by_doctor": [("D1", "Eve Fox", 3, 550.0), ("D2", "Gus Hill", 1, 50.0), (None, None, 2, -100.0)],
    "branch_revenue_share": [("East", 550.0, 1.1), ("West", 50.0, 0.1), (None, -100.0, -0.2)],
    "patient_age_distribution": [(30, 1), (60, 1), (None, 1)],
    "patient_gender_distribution": [("F", 1, 1 / 3), ("M", 2, 2 / 3)],
    "registration_cohorts": [(2023, 2), (2024, 1)],
    "insurer_mix": [("North", 2, 600.0), ("Self-Pay", 1, 0.0)],
    "revenue_per_patient": [(500.0, 2, 250.0)],
    "revenue_vs_peak": [(2024, 1, 400.0, 400.0, 0.0), (2024, 2, 50.0, 400.0, -0.875), (2024, 7, 50.0, 400.0, -0.875)],
    "half_year_change": [(2024, 450.0, 50.0, 50 / 450 - 1)],
    "top_patients_by_revenue": [(1, "P1", 400.0, 3), (2, "P2", 200.0, 2)],
    # The refund without a patient lowers the total, but not the top patients' sum.
    "top_patient_concentration": [(10, 600.0, 500.0, 1.2)],
    "completed_revenue": [(3, 550.0)],
    "billed_unattended_audit": [("B3", "T3", "A3", "Cancelled", 50.0)],
    # 'B5' and 'B5 ' are two raw keys and one staged key.
    "unique_violations": [("stg_billing", "bill_id", "B5", 2), ("fct_billing", "bill_id", "B5", 2)],
    "orphan_violations": [("stg_appointments", "patient_id", "A5", "P9", "stg_patients"), ("stg_appointments", "doctor_id", "A5", "D9", "stg_doctors"),
                          ("stg_treatments", "appointment_id", "T5", "A8", "stg_appointments"), ("stg_billing", "treatment_id", "B5", "T8", "stg_treatments"),
                          ("fct_appointments", "patient_id", "A5", "P9", "dim_patient"), ("fct_appointments", "doctor_id", "A5", "D9", "dim_doctor")],
    "accepted_value_violations": [("stg_billing", "payment_method", "Check", 1), ("stg_billing", "payment_status", "Refunded", 1)],
}

#: Checks of the hospital that fail, each with one failure; the other 21 pass.
FAILED = {("stg_billing", "bill_id", "unique"), ("fct_billing", "bill_id", "unique"), ("stg_appointments", "patient_id", "relationships"),
          ("stg_appointments", "doctor_id", "relationships"), ("stg_treatments", "appointment_id", "relationships"),
          ("stg_billing", "treatment_id", "relationships"), ("fct_appointments", "patient_id", "relationships"),
          ("fct_appointments", "doctor_id", "relationships"), ("stg_billing", "payment_method", "accepted_values"),
          ("stg_billing", "payment_status", "accepted_values")}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("clinic"))
    clinic.write(spark, path)
    return path


@pytest.mark.parametrize("name", EXPECTED)
def test_figures(spark, folder, name):
    assert spark_rows(getattr(jobs, name)(spark, folder)) == normalise(EXPECTED[name])


def test_quality_report(spark, folder):
    rows = jobs.quality_report(spark, folder).collect()
    assert len(rows) == 31
    assert {(r.model, r.column_name, r.check_name) for r in rows if not r.passed} == FAILED
    assert all(r.failures == (not r.passed) for r in rows)
