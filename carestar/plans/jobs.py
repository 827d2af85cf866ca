"""Runnable jobs: each takes a session and the folder holding the raw tables
(``raw_<entity>.parquet`` and ``extract_lines.parquet``) and returns a DataFrame.

Jobs compose the lazy models, so Spark plans each one end to end: only the
marts, columns and rows a job needs are read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from carestar.plans import audits, followup, forecast, history, kpis, marts, people, quality, staging
from carestar.plans.marts import Star, build_star
from carestar.plans.staging import RawTables, Staged, stage_all


_log = logging.getLogger(__name__)


class _Lazy:
    """Attribute access that builds each DataFrame on first use.

    PySpark analyses every plan as it is built, so building only the models a
    job touches keeps planning time proportional to the job.
    """

    def __init__(self, **builders):
        self._builders = builders
        self._built: dict = {}

    def __getattr__(self, name: str):
        builders = self.__dict__.get("_builders", {})
        if name not in builders:
            raise AttributeError(name)
        if name not in self._built:
            self._built[name] = builders[name]()
        return self._built[name]


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables.read(spark, folder)


def _staged(spark: SparkSession, folder: str) -> Staged:
    return stage_all(_raw(spark, folder))


def _lazy_staged(spark: SparkSession, folder: str) -> _Lazy:
    from carestar.plans.staging import ENTITIES, stage

    def builder(name):
        e = ENTITIES[name]
        return lambda: stage(e, spark.read.parquet(f"{folder}/{e.raw_table}.parquet"))

    return _Lazy(**{name: builder(name) for name in ENTITIES})


def _star(spark: SparkSession, folder: str) -> _Lazy:
    """The six marts over ``folder``, each built only when a job reads it."""
    st = _lazy_staged(spark, folder)
    return _Lazy(
        dim_patient=lambda: marts.dim_patient(st.patients),
        dim_doctor=lambda: marts.dim_doctor(st.doctors),
        dim_date=lambda: marts.dim_date(st.appointments, st.treatments, st.billing, st.patients),
        fct_appointments=lambda: marts.fct_appointments(st.appointments),
        fct_treatments=lambda: marts.fct_treatments(st.treatments, st.appointments),
        fct_billing=lambda: marts.fct_billing(st.billing),
    )


def _staged_snapshot(spark: SparkSession, folder: str, purpose: str) -> Staged:
    """Staged models written once to a new folder under the checkpoint root."""
    from carestar.plans.staging import snapshot_staged
    from carestar.session import fresh_run_dir
    return snapshot_staged(spark, _staged(spark, folder), fresh_run_dir(spark, purpose))


def _work_dir(spark: SparkSession, purpose: str) -> str:
    """Where a job keeps its tables: below the folder that the session setting
    ``carestar.warehouse`` names, so that runs continue each other's work, else a new one."""
    from carestar.session import fresh_run_dir
    shared = spark.conf.get("carestar.warehouse", None)
    return f"{shared.rstrip('/')}/{purpose}" if shared else fresh_run_dir(spark, purpose)


def _warehouse(spark: SparkSession):
    from carestar.sources.layers import Warehouse
    return Warehouse(spark, _work_dir(spark, "layers"), spark.conf.get("carestar.database_prefix", ""))


def _published_view(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """The staging view over the warehouse's raw table, or over that of
    ``folder`` where none was ingested; it follows later reloads."""
    from carestar.plans.pipeline import attach_raw_folder
    e, wh = staging.ENTITIES[entity], _warehouse(spark)
    with wh.step():
        attach_raw_folder(wh, folder, [entity], keep_ingested=True)
        wh.publish_view("staging", e.model, staging.staging_view_sql(e, wh.qualified("raw", e.raw_table)))
    return wh.table("staging", e.model)


def _published_table(spark: SparkSession, folder: str, mart: str) -> DataFrame:
    """The mart built from ``folder``, written as a table that replaces the one before."""
    wh = _warehouse(spark)
    wh.publish_table(getattr(_star(spark, folder), mart), "analytics", mart)
    return wh.table("analytics", mart)


# ----------------------------------------------------------------- staging


def stg_patients(spark: SparkSession, folder: str) -> DataFrame:
    return _published_view(spark, folder, "patients")


def stg_doctors(spark: SparkSession, folder: str) -> DataFrame:
    return _published_view(spark, folder, "doctors")


def stg_appointments(spark: SparkSession, folder: str) -> DataFrame:
    return _published_view(spark, folder, "appointments")


def stg_treatments(spark: SparkSession, folder: str) -> DataFrame:
    return _published_view(spark, folder, "treatments")


def stg_billing(spark: SparkSession, folder: str) -> DataFrame:
    return _published_view(spark, folder, "billing")


# ------------------------------------------------------------------- marts


def dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table(spark, folder, "dim_patient")


def dim_doctor(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table(spark, folder, "dim_doctor")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table(spark, folder, "dim_date")


def fct_appointments(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table(spark, folder, "fct_appointments")


def fct_treatments(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table(spark, folder, "fct_treatments")


def fct_billing(spark: SparkSession, folder: str) -> DataFrame:
    return _published_table(spark, folder, "fct_billing")


def dim_patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of the patients' details, written as a table that replaces the one before."""
    wh = _warehouse(spark)
    wh.publish_table(history.dim_patient_history(_raw(spark, folder).patients), "analytics", "dim_patient_history")
    return wh.table("analytics", "dim_patient_history")


# -------------------------------------------------------------------- KPIs


def revenue_by_treatment_type(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_by_treatment_type(_star(spark, folder).fct_treatments)


def treatment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.treatment_mix(_star(spark, folder).fct_treatments)


def visits_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.visits_by_day(_star(spark, folder).fct_appointments)


def visits_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.visits_by_month(_star(spark, folder).fct_appointments)


def visits_by_doctor(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.visits_by_doctor(s.fct_appointments, s.dim_doctor)


def visits_by_specialization(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.visits_by_specialization(s.fct_appointments, s.dim_doctor)


def appointment_status_rates(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.appointment_status_rates(_star(spark, folder).fct_appointments)


def status_rates_by_doctor(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.status_rates_by_doctor(_star(spark, folder).fct_appointments)


def peak_slots(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.peak_slots(_star(spark, folder).fct_appointments)


def approx_patients_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.approx_patients_by_month(_star(spark, folder).fct_appointments)


def patient_age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.patient_age_distribution(_star(spark, folder).dim_patient)


def patient_gender_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.patient_gender_distribution(_star(spark, folder).dim_patient)


def registration_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.registration_cohorts(_star(spark, folder).dim_patient)


def patient_exact_age(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.patient_exact_age(_star(spark, folder).dim_patient)


def mask_patient_pii(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.mask_patient_pii(_star(spark, folder).dim_patient)


def overview_cards(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.overview_cards(s.fct_appointments, s.fct_billing)


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_by_month(_star(spark, folder).fct_billing)


def receivables_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.receivables_over_time(_star(spark, folder).fct_billing)


def revenue_vs_peak(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_vs_peak(_star(spark, folder).fct_billing)


def half_year_change(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.half_year_change(_star(spark, folder).fct_billing)


def payment_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payment_status_mix(_star(spark, folder).fct_billing)


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payment_method_mix(_star(spark, folder).fct_billing)


def collection_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.collection_rate(_star(spark, folder).fct_billing)


def revenue_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_per_patient(_star(spark, folder).fct_billing)


def top_patients_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_patients_by_revenue(_star(spark, folder).fct_billing)


def top_patient_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_patient_concentration(_star(spark, folder).fct_billing)


def insurer_mix(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.insurer_mix(s.dim_patient, s.fct_billing)


def collection_rate_by_insurer(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.collection_rate_by_insurer(s.dim_patient, s.fct_billing)


def revenue_by_doctor(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.revenue_by_doctor(s.fct_billing, s.fct_treatments, s.dim_doctor)


def branch_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.branch_revenue_share(s.fct_billing, s.fct_treatments, s.dim_doctor)


def revenue_per_patient_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.revenue_per_patient_by_branch(s.fct_billing, s.fct_treatments, s.dim_doctor)


def completed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    # The staged treatments know their visit, so the treatment fact's own join isn't needed.
    st = _lazy_staged(spark, folder)
    return kpis.completed_revenue(marts.fct_billing(st.billing), st.treatments, marts.fct_appointments(st.appointments))


# --------------------------------------------------------------- follow-up


def payment_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return history.payment_recovery(_raw(spark, folder).billing)


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    return followup.receivables_aging(_star(spark, folder).fct_billing)


def charge_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    st = _lazy_staged(spark, folder)
    return followup.charge_reconciliation(st.treatments, st.billing)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return followup.cohort_retention(s.dim_patient, s.fct_appointments)


def unusual_charges(spark: SparkSession, folder: str) -> DataFrame:
    return followup.unusual_charges(_lazy_staged(spark, folder).treatments)


def duplicate_patients(spark: SparkSession, folder: str) -> DataFrame:
    return people.duplicate_patients(_star(spark, folder).dim_patient)


def visit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return forecast.visit_forecast(s.fct_appointments, s.dim_doctor)


# ------------------------------------------------------- checks and audits


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    st = _staged(spark, folder)
    return quality.quality_report(st, build_star(st))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    st = _staged(spark, folder)
    return quality.unique_violations(st, build_star(st))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    st = _staged(spark, folder)
    return quality.not_null_violations(_raw(spark, folder), st, build_star(st))


def orphan_violations(spark: SparkSession, folder: str) -> DataFrame:
    st = _staged_snapshot(spark, folder, "orphan_violations")
    return quality.orphan_violations(st, build_star(st))


def accepted_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    st = _lazy_staged(spark, folder)
    return quality.accepted_value_violations(st)


def unchecked_reference_counts(spark: SparkSession, folder: str) -> DataFrame:
    st = _staged(spark, folder)
    return quality.unchecked_reference_counts(build_star(st))


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.load_counts(_raw(spark, folder))


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return audits.staging_rejects(_raw(spark, folder))


def parse_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.parse_failure_counts(_raw(spark, folder))


def bill_patient_consistency(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return audits.bill_patient_consistency(s.fct_billing, s.fct_treatments)


def billed_unattended_audit(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return audits.billed_unattended_audit(s.fct_billing, s.fct_treatments, s.fct_appointments)


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A few rows of the treatment fact for a spot check after a build: of the
    published table, or of the models where none is published."""
    published = _warehouse(spark).written_version("analytics", "fct_treatments")
    return (spark.read.parquet(published) if published else _star(spark, folder).fct_treatments).limit(n)


# ------------------------------------------------- ingest, build and refresh


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/extract_lines.parquet")


def extract_parse(spark: SparkSession, folder: str) -> DataFrame:
    from carestar.sources.extracts import extract_parse as parse
    return parse(_lines(spark, folder))


def ingest_raw_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed extracts of ``folder`` into a new warehouse's raw layer."""
    from carestar.plans.pipeline import ingest_raw_extracts as ingest
    return ingest(_warehouse(spark), _lines(spark, folder))


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Attach the raw tables of ``folder``, publish staging, write the six marts."""
    from carestar.plans.pipeline import attach_raw_folder, build_star_schema as build, publish_staging
    wh = _warehouse(spark)
    attach_raw_folder(wh, folder, keep_ingested=True)
    return build(wh, publish_staging(wh))


def table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    from carestar.plans.pipeline import (attach_raw_folder, build_star_schema as build,
                                         publish_staging, table_catalog as catalog)
    wh = _warehouse(spark)
    attach_raw_folder(wh, folder, keep_ingested=True)
    build(wh, publish_staging(wh))
    return catalog(wh)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run: the raw tables of ``folder`` as the raw layer, the landed
    extracts ingested over them, then staging, marts and checks.  Returns the
    check report, also when checks failed."""
    from carestar.plans.pipeline import RefreshFailed, attach_raw_folder, refresh_all as refresh
    wh = _warehouse(spark)
    attach_raw_folder(wh, folder, keep_ingested=True)
    try:
        return refresh(wh, _lines(spark, folder))
    except RefreshFailed as failure:
        if failure.report is None:
            raise
        return failure.report


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All dashboard tiles, published as one analytics table and read back."""
    from carestar.plans.dashboard import dashboard_tiles
    wh = _warehouse(spark)
    star = build_star(_staged_snapshot(spark, folder, "dashboard_refresh"))
    wh.publish_table(dashboard_tiles(star), "analytics", "dashboard_tiles")
    return wh.table("analytics", "dashboard_tiles")


def refresh_in_place(spark: SparkSession, folder: str, newest_day: str | None = None) -> DataFrame:
    """Publish the marts as of the day before the newest loads, refresh them where
    they stand with these loads, check them, and return what changed in each."""
    from carestar.plans.pipeline import RefreshFailed, latest_load_day, publish_staging, refresh_marts, refreshed_marts, run_checks, show_raw_loads
    wh = _warehouse(spark)
    day = newest_day or latest_load_day(_raw(spark, folder))
    show_raw_loads(wh, folder, day, inclusive=False)
    publish_staging(wh)
    refresh_marts(wh)
    show_raw_loads(wh, folder, day)
    changes, staged = refreshed_marts(wh)
    try:
        run_checks(wh, staged)
    except RefreshFailed as failure:
        _log.warning("the refreshed marts are published, but %s", failure)
    return changes


def anonymised_release(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Write the marts without personal details to the release layer and return
    the released bills.  Releases share codes when they share the secret; without
    one, a new one is drawn and forgotten."""
    from secrets import token_bytes
    from carestar.plans.release import MARTS, released_calendar, released_marts
    wh, dated = _warehouse(spark), [name for name in MARTS if name != "dim_date"]
    with wh.step():
        wh.publish_tables(released_marts(_star(spark, folder), secret or token_bytes(32), dated), "release")
        wh.publish_table(released_calendar({name: wh.table("release", name) for name in dated}), "release", "dim_date")
    return wh.table("release", "fct_billing").select(
        "bill_code", "patient_code", "treatment_code", "date_key", "amount", "payment_method", "payment_status")


def no_show_risk(spark: SparkSession, folder: str) -> DataFrame:
    from carestar.plans.no_show import no_show_risk as risk
    s = _star(spark, folder)
    return risk(s.fct_appointments, s.dim_patient, s.dim_doctor)


def appointments_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every raw appointment load that isn't applied yet into a persistent staged table."""
    from carestar.streaming.upsert import MergedTable, apply_loads
    table = MergedTable(spark, _work_dir(spark, "appointments"))
    apply_loads(table, _raw(spark, folder).appointments)
    return table.staged()


def extract_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed extract lines of ``folder`` into the raw tables until caught up."""
    from carestar.session import fresh_run_dir
    from carestar.streaming.extract_stream import ingested_records, publish_ingested_tables, start_extract_stream
    run = fresh_run_dir(spark, "extract_stream_ingest")
    start_extract_stream(spark, folder, f"{run}/sink", f"{run}/checkpoint", file_glob="extract_lines*.parquet").awaitTermination()
    publish_ingested_tables(_warehouse(spark), f"{run}/sink")
    return ingested_records(spark, f"{run}/sink")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrivals(_raw(spark, folder))


def doctor_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.doctor_utilisation(s.fct_appointments, s.dim_doctor)


def revenue_by_payer_type(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return kpis.revenue_by_payer_type(s.dim_patient, s.fct_billing)
