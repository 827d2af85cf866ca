"""Staging models: clean, type and deduplicate the five raw extract tables.

Each raw table keeps every data column as text plus ``_loaded_at`` and
``_source_file``.  Staging drops rows with a NULL key, keeps the latest load
of every raw key (ties broken by the data columns in header order), and
applies one rule per column.  Rules are Spark SQL fragments so that the same
text drives the DataFrame and the published view.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from carestar.functions.dates import parse_date_sql, parse_time_sql
from carestar.functions.numbers import parse_money_sql, parse_whole_number_sql
from carestar.functions.text import lower_trim_sql, title_case_sql, trim_sql, upper_trim_sql
from carestar.operators.dedup import dedup_latest, superseded_rows

LOADED_AT = "_loaded_at"
SOURCE_FILE = "_source_file"

Rule = Callable[[str], str]


@dataclass(frozen=True)
class Entity:
    """One extract: its key, its data columns in header order, its staging rules.

    ``typed`` lists the staged columns whose rule parses text into a type.
    """

    name: str
    key: str
    columns: tuple[str, ...]
    rules: dict[str, Rule]
    typed: tuple[str, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def model(self) -> str:
        return f"stg_{self.name}"

    @property
    def tiebreak(self) -> list[str]:
        return [c for c in self.columns if c != self.key] + [SOURCE_FILE]

    def rule_sql(self, column: str, source: str | None = None) -> str:
        return self.rules[column](f"`{source or column}`")

    def projection(self) -> list[str]:
        return [f"{self.rule_sql(c)} AS `{c}`" for c in self.columns]


PATIENTS = Entity(
    "patients", "patient_id",
    ("patient_id", "first_name", "last_name", "gender", "date_of_birth", "contact_number",
     "address", "registration_date", "insurance_provider", "insurance_number", "email"),
    {"patient_id": trim_sql, "first_name": title_case_sql, "last_name": title_case_sql,
     "gender": upper_trim_sql, "date_of_birth": parse_date_sql, "contact_number": trim_sql,
     "address": trim_sql, "registration_date": parse_date_sql,
     "insurance_provider": trim_sql, "insurance_number": trim_sql, "email": lower_trim_sql},
    ("date_of_birth", "registration_date"),
)

DOCTORS = Entity(
    "doctors", "doctor_id",
    ("doctor_id", "first_name", "last_name", "specialization", "phone_number",
     "years_experience", "hospital_branch", "email"),
    {"doctor_id": trim_sql, "first_name": title_case_sql, "last_name": title_case_sql,
     "specialization": trim_sql, "phone_number": trim_sql,
     "years_experience": parse_whole_number_sql, "hospital_branch": trim_sql,
     "email": lower_trim_sql},
    ("years_experience",),
)

APPOINTMENTS = Entity(
    "appointments", "appointment_id",
    ("appointment_id", "patient_id", "doctor_id", "appointment_date", "appointment_time",
     "reason_for_visit", "status"),
    {"appointment_id": trim_sql, "patient_id": trim_sql, "doctor_id": trim_sql,
     "appointment_date": parse_date_sql, "appointment_time": parse_time_sql,
     "reason_for_visit": trim_sql, "status": trim_sql},
    ("appointment_date", "appointment_time"),
)

TREATMENTS = Entity(
    "treatments", "treatment_id",
    ("treatment_id", "appointment_id", "treatment_type", "description", "cost",
     "treatment_date"),
    {"treatment_id": trim_sql, "appointment_id": trim_sql, "treatment_type": trim_sql,
     "description": trim_sql, "cost": parse_money_sql, "treatment_date": parse_date_sql},
    ("cost", "treatment_date"),
)

BILLING = Entity(
    "billing", "bill_id",
    ("bill_id", "patient_id", "treatment_id", "bill_date", "amount", "payment_method",
     "payment_status"),
    {"bill_id": trim_sql, "patient_id": trim_sql, "treatment_id": trim_sql,
     "bill_date": parse_date_sql, "amount": parse_money_sql, "payment_method": trim_sql,
     "payment_status": trim_sql},
    ("bill_date", "amount"),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in
                               (PATIENTS, DOCTORS, APPOINTMENTS, TREATMENTS, BILLING)}


@dataclass(frozen=True)
class RawTables:
    """The five raw extract tables, every data column text."""

    patients: DataFrame
    doctors: DataFrame
    appointments: DataFrame
    treatments: DataFrame
    billing: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> RawTables:
        """Read ``raw_<entity>.parquet`` from ``folder``."""
        return cls(**{name: spark.read.parquet(f"{folder}/{e.raw_table}.parquet")
                      for name, e in ENTITIES.items()})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str = "raw") -> RawTables:
        return cls(**{name: spark.table(f"{database}.{e.raw_table}")
                      for name, e in ENTITIES.items()})

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[Entity, DataFrame]]:
        return [(ENTITIES[f.name], getattr(self, f.name)) for f in fields(self)]


def kept_raw_rows(entity: Entity, raw: DataFrame, trim_key: bool = False) -> DataFrame:
    """The raw rows that staging keeps: one per non-NULL raw key, latest load.

    Keys are compared as stored, so ' P1' and 'P1' are two keys; with
    ``trim_key`` they are compared after trimming, giving one row per staged
    key.
    """
    cols = list(entity.columns) + [LOADED_AT, SOURCE_FILE]
    df = raw.select(*cols)
    if not trim_key:
        return dedup_latest(df, entity.key, LOADED_AT, entity.tiebreak)
    from pyspark.sql import functions as F
    grouped = df.withColumn("_trimmed_key", F.expr(trim_sql(f"`{entity.key}`")))
    return dedup_latest(grouped, "_trimmed_key", LOADED_AT, entity.tiebreak).drop("_trimmed_key")


def stage(entity: Entity, raw: DataFrame, trim_key: bool = False) -> DataFrame:
    """The staged model of one entity: kept rows with every column rule applied."""
    return kept_raw_rows(entity, raw, trim_key).selectExpr(*entity.projection())


def rejected_raw_rows(entity: Entity, raw: DataFrame) -> DataFrame:
    """Raw rows that staging drops, with the reason ``null_key`` or ``superseded``."""
    from pyspark.sql import functions as F

    cols = list(entity.columns) + [LOADED_AT, SOURCE_FILE]
    narrow = raw.select(*cols)
    null_keys = narrow.where(F.col(entity.key).isNull()).withColumn("reason", F.lit("null_key"))
    losers = superseded_rows(narrow, kept_raw_rows(entity, raw), entity.key)
    return null_keys.unionByName(losers.withColumn("reason", F.lit("superseded")))


def staging_view_sql(entity: Entity, source: str) -> str:
    """SQL text of the staging view over the raw relation ``source``."""
    order = ", ".join([f"`{LOADED_AT}` DESC"] +
                      [f"`{c}` ASC NULLS LAST" for c in entity.tiebreak])
    select = ",\n       ".join(entity.projection())
    return (f"SELECT {select}\nFROM (SELECT *, row_number() OVER ("
            f"PARTITION BY `{entity.key}` ORDER BY {order}) AS __dedup_rank\n"
            f"      FROM {source} WHERE `{entity.key}` IS NOT NULL)\n"
            f"WHERE __dedup_rank = 1")


@dataclass(frozen=True)
class Staged:
    """The five staged models."""

    patients: DataFrame
    doctors: DataFrame
    appointments: DataFrame
    treatments: DataFrame
    billing: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def stage_all(raw: RawTables) -> Staged:
    return Staged(**{e.name: stage(e, df) for e, df in raw.items()})


def snapshot_staged(spark: SparkSession, staged: Staged, folder: str) -> Staged:
    """Write every staged model once under ``folder`` and read it back.

    For plans that use one staged model in many branches: Spark would run
    the dedup shuffle once per branch, while the snapshot runs it once, cuts
    the lineage and lives on the shared file system, so a lost executor does
    not force it again.  ``folder`` must be new; nothing is overwritten.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item: tuple[str, DataFrame]) -> str:
        name, df = item
        df.write.mode("errorifexists").parquet(f"{folder}/{name}", compression="zstd")
        return name

    # The five writes are independent jobs; submitting them together lets
    # the scheduler overlap them instead of running them one after another.
    with ThreadPoolExecutor(max_workers=len(fields(staged))) as pool:
        names = list(pool.map(write, staged.items()))
    return Staged(**{n: spark.read.parquet(f"{folder}/{n}") for n in names})
