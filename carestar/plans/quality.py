"""Declared data checks over staging and marts, and the listings behind them.

Checks run after the models are built and never block a write.  Each generic
check returns its violations (no rows is a pass); the report counts failures
per declared check in one plan.  Counting checks turn all checked columns into
rows of check and value and group them once.  Tasks combine equal values before
the shuffle, so a value that a third of the rows hold costs one row there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.plans.marts import Star
from carestar.plans.staging import ENTITIES, RawTables, Staged


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    name: str
    parent: str | None = None
    field: str | None = None
    values: tuple[str, ...] = ()


# Keys with 'unique' and 'not_null' checks, in declaration order.
KEY_CHECKS = (
    ("stg_patients", "patient_id"), ("stg_doctors", "doctor_id"),
    ("stg_appointments", "appointment_id"), ("stg_treatments", "treatment_id"),
    ("stg_billing", "bill_id"), ("dim_patient", "patient_id"), ("dim_doctor", "doctor_id"),
    ("dim_date", "date_key"), ("fct_appointments", "appointment_id"),
    ("fct_treatments", "treatment_id"), ("fct_billing", "bill_id"),
)

# Declared references: child model, column, parent model, parent column.
RELATIONSHIPS = (
    ("stg_appointments", "patient_id", "stg_patients", "patient_id"),
    ("stg_appointments", "doctor_id", "stg_doctors", "doctor_id"),
    ("stg_treatments", "appointment_id", "stg_appointments", "appointment_id"),
    ("stg_billing", "treatment_id", "stg_treatments", "treatment_id"),
    ("fct_appointments", "patient_id", "dim_patient", "patient_id"),
    ("fct_appointments", "doctor_id", "dim_doctor", "doctor_id"),
)

# Accepted values, compared exactly after staging's trim.
ACCEPTED_VALUES = (
    ("stg_appointments", "status", ("Scheduled", "Completed", "Cancelled", "No-show")),
    ("stg_billing", "payment_method", ("Credit Card", "Insurance", "Cash")),
    ("stg_billing", "payment_status", ("Paid", "Pending", "Failed")),
)

# Documented mart references that no declared check covers.
UNCHECKED_REFERENCES = (
    ("fct_appointments", "date_key", "dim_date", "date_key"),
    ("fct_treatments", "patient_id", "dim_patient", "patient_id"),
    ("fct_treatments", "doctor_id", "dim_doctor", "doctor_id"),
    ("fct_treatments", "date_key", "dim_date", "date_key"),
    ("fct_billing", "patient_id", "dim_patient", "patient_id"),
    ("fct_billing", "treatment_id", "fct_treatments", "treatment_id"),
    ("fct_billing", "date_key", "dim_date", "date_key"),
)

# The own key of each child model, used to name orphan rows.
CHILD_KEYS = {"stg_appointments": "appointment_id", "stg_treatments": "treatment_id",
              "stg_billing": "bill_id", "fct_appointments": "appointment_id",
              "fct_treatments": "treatment_id", "fct_billing": "bill_id"}


def declared_checks() -> list[Check]:
    """The 31 declared checks."""
    checks: list[Check] = []
    for model, col in KEY_CHECKS:
        checks += [Check(model, col, "unique"), Check(model, col, "not_null")]
    checks += [Check(m, c, "relationships", p, f) for m, c, p, f in RELATIONSHIPS]
    checks += [Check(m, c, "accepted_values", values=v) for m, c, v in ACCEPTED_VALUES]
    return checks


class Models:
    """Name-to-DataFrame access over the staged models and the marts."""

    def __init__(self, staged: Staged, star: Star):
        self._by_name = {e.model: staged.get(n) for n, e in ENTITIES.items()}
        self._by_name.update(dict(star.items()))

    def __getitem__(self, name: str) -> DataFrame:
        return self._by_name[name]


# --------------------------------------------------------- generic checks


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``field``."""
    keys = parent.select(F.col(field).alias("_parent_key"))
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def _grouped_values(models, uses: Sequence[tuple[int, str, str, bool]]) -> DataFrame:
    """The values of several checks: number, value, its rows in the checked
    column (own) and in the column it refers to (parents).

    ``uses`` holds a check's number, a model, its column, and whether the check
    refers to that column.  Each model is read once, whatever the number of
    checks on it, and a reference meets its parents in the grouping, without a join.
    """
    parts = []
    for model in dict.fromkeys(m for _, m, _, _ in uses):
        columns = [F.struct(F.lit(k).alias("number"), F.col(c).cast("string").alias("value"), F.lit(parent).alias("parent"))
                   for k, m, c, parent in uses if m == model]
        parts.append(models[model].select(F.inline(F.array(*columns))))
    return _stacked(parts).groupBy("number", "value").agg(F.count_if(~F.col("parent")).alias("own"), F.count_if("parent").alias("parents"))


def _stacked(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _numbered(df: DataFrame, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small table of checks beside their figures; a check without any values keeps NULLs."""
    return df.sparkSession.createDataFrame(list(rows), schema).join(df, "number", "left")


def _held() -> Column:
    """Over grouped values: those that the checked column holds."""
    return F.col("value").isNotNull() & (F.col("own") > 0)


def _orphan_rows() -> Column:
    return F.sum(F.when(_held() & (F.col("parents") == 0), F.col("own")))


def _null_rows() -> Column:
    return F.sum(F.when(F.col("value").isNull(), F.col("own")))


def quality_report(staged: Staged, star: Star) -> DataFrame:
    """One row per declared check: model, column, check, failures, passed."""
    checks, numbers, uses = declared_checks(), {}, []
    for c in checks:
        # A key's two checks share its values.
        key = (c.model, c.column, "key" if c.name in ("unique", "not_null") else c.name)
        if key not in numbers:
            numbers[key] = len(numbers)
            uses.append((numbers[key], c.model, c.column, False))
            if c.parent:
                uses.append((numbers[key], c.parent, c.field, True))
    number = [numbers[c.model, c.column, "key" if c.name in ("unique", "not_null") else c.name] for c in checks]
    accepted = F.lit(False)
    for k, c in zip(number, checks):
        if c.values:
            accepted |= (F.col("number") == k) & F.col("value").isin(*c.values)
    figures = _grouped_values(Models(staged, star), uses).groupBy("number").agg(
        F.count_if(_held() & (F.col("own") > 1)).alias("unique"), _null_rows().alias("not_null"), _orphan_rows().alias("relationships"),
        F.count_if(_held() & ~accepted).alias("accepted_values"))
    report = _numbered(figures, [(k, c.model, c.column, c.name) for k, c in zip(number, checks)],
                       "number int, model string, column_name string, check_name string")
    failures = F.coalesce(*[F.when(F.col("check_name") == name, F.col(name)) for name in ("unique", "not_null", "relationships", "accepted_values")], F.lit(0))
    return report.select("model", "column_name", "check_name", failures.cast("bigint").alias("failures")).withColumn("passed", F.col("failures") == 0)


# ------------------------------------------------------------ listings


def unique_violations(staged: Staged, star: Star) -> DataFrame:
    """Key values held by more than one row, per declared 'unique' check."""
    grouped = _grouped_values(Models(staged, star), [(k, m, c, False) for k, (m, c) in enumerate(KEY_CHECKS)])
    repeated = grouped.where(_held() & (F.col("own") > 1))
    return _numbered(repeated, [(k, m, c) for k, (m, c) in enumerate(KEY_CHECKS)], "number int, model string, column_name string").where(
        "own IS NOT NULL").select("model", "column_name", "value", F.col("own").alias("occurrences"))


def not_null_violations(raw: RawTables, staged: Staged, star: Star) -> DataFrame:
    """NULL counts of the raw keys and of every 'not_null' checked column."""
    models = Models(staged, star)
    targets = [(e.raw_table, e.key, raw.get(n)) for n, e in ENTITIES.items()]
    targets += [(m, c, models[m]) for m, c in KEY_CHECKS]
    parts = [df.agg(F.count_if(F.col(c).isNull()).cast("bigint").alias("null_rows"))
             .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), "null_rows")
             for m, c, df in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_violations(staged: Staged, star: Star) -> DataFrame:
    """Child rows of the declared references whose value has no parent."""
    models = Models(staged, star)
    parts = []
    for m, c, p, f in RELATIONSHIPS:
        orphans = check_relationships(models[m], c, models[p], f)
        parts.append(orphans.select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"),
            F.col(CHILD_KEYS[m]).alias("child_key"), F.col(c).alias("value"),
            F.lit(p).alias("parent")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_value_violations(staged: Staged) -> DataFrame:
    """Values outside the accepted lists, with their rows."""
    by_model = {e.model: n for n, e in ENTITIES.items()}
    checks = list(enumerate(ACCEPTED_VALUES))
    grouped = _grouped_values({m: getattr(staged, by_model[m]) for _, (m, _, _) in checks}, [(k, m, c, False) for k, (m, c, _) in checks])
    accepted = F.lit(False)
    for k, (_, _, values) in checks:
        accepted |= (F.col("number") == k) & F.col("value").isin(*values)
    return _numbered(grouped.where(_held() & ~accepted), [(k, m, c) for k, (m, c, _) in checks], "number int, model string, column_name string").where(
        "own IS NOT NULL").select("model", "column_name", "value", F.col("own").alias("rows"))


def unchecked_reference_counts(star: Star) -> DataFrame:
    """Dangling and NULL counts of the mart references no declared check covers."""
    references = list(enumerate(UNCHECKED_REFERENCES))
    uses = [(k, m, c, False) for k, (m, c, _, _) in references] + [(k, p, f, True) for k, (_, _, p, f) in references]
    counted = _grouped_values(dict(star.items()), uses).groupBy("number").agg(_orphan_rows().alias("orphans"), _null_rows().alias("nulls"))
    zero = F.lit(0).cast("bigint")
    return _numbered(counted, [(k, m, c, p) for k, (m, c, p, _) in references],
                     "number int, model string, column_name string, parent string").select(
        "model", "column_name", "parent", F.coalesce("orphans", zero).alias("orphan_rows"), F.coalesce("nulls", zero).alias("null_rows"))
