"""The daily refresh: ingest landed extracts, publish staging views, rebuild the
marts, run the checks.

Steps run in a fixed order and a failing step stops the run.  Every write is
a full replacement published by an atomic switch of the catalog table, so a
rerun after a stop at any point gives the same tables and report.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from datetime import timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.plans import quality
from carestar.plans.marts import build_star
from carestar.plans.staging import (ENTITIES, LOADED_AT, SOURCE_FILE, RawTables, Staged,
                                    snapshot_staged, staging_view_sql)
from carestar.sources.extracts import (ENTITY_NAMES, bind_values, entity_of, header_lines, header_width,
                                       lines_with_header_names, with_header_names)
from carestar.session import run_token
from carestar.sources.layers import Warehouse

_log = logging.getLogger(__name__)

MART_NAMES = ("dim_patient", "dim_doctor", "dim_date", "fct_appointments", "fct_treatments",
              "fct_billing")


class RefreshFailed(RuntimeError):
    """A step of the refresh failed and later steps did not run, or a check
    failed; then ``report`` holds the check report of the published tables."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def load_instant(now: dt.datetime | None = None) -> str:
    """ISO-8601 UTC text with microseconds, the ``_loaded_at`` of one run."""
    t = (now or dt.datetime.now(timezone.utc)).astimezone(timezone.utc)
    return t.isoformat(timespec="microseconds")


def raw_rows_from_extracts(lines: DataFrame, loaded_at: str,
                           width: int | None = None) -> DataFrame:
    """Every extract record as ``entity`` plus its fields bound by header name."""
    w = width if width is not None else header_width(lines)
    records = bind_values(lines_with_header_names(lines, w), w)
    return records.select(entity_of(F.col("file_name")).alias("entity"), "file_name",
                          "fields", F.lit(loaded_at).alias(LOADED_AT),
                          F.col("file_name").alias(SOURCE_FILE))


def raw_table_rows(records: DataFrame, entity: str) -> DataFrame:
    """The rows of ``raw_<entity>``: header columns in table order, all text."""
    e = ENTITIES[entity]
    return (records.where(F.col("entity") == entity)
            .select(*[F.col("fields")[c].alias(c) for c in e.columns], LOADED_AT, SOURCE_FILE))


def ingest_raw_extracts(wh: Warehouse, lines: DataFrame, loaded_at: str | None = None) -> DataFrame:
    """Load every landed extract file into its entity's raw table.

    A raw table with at least one file is fully replaced by its files' rows;
    the others are untouched.  Returns file_name, table_name and rows per file.
    Fails when a file has no header, names no known entity or lacks its
    entity's key column, and warns of columns that the raw table doesn't have.
    """
    spark = wh.spark
    stamp = loaded_at or load_instant()
    files = (lines.groupBy("file_name")
             .agg(F.count_if(F.col("line_number") == 1).alias("headers"),
                  F.count_if((F.col("line_number") > 1) & (F.col("line") != "")).alias("rows"))
             .withColumn("entity", entity_of(F.col("file_name"))))
    width = header_width(lines)
    names = with_header_names(header_lines(lines), width).select("file_name", "names")
    report = files.where("headers = 1").join(names, "file_name").unionByName(
        files.where("headers != 1"), allowMissingColumns=True).select(
        "file_name", F.concat(F.lit("raw_"), F.col("entity")).alias("table_name"),
        F.col("rows").cast("bigint"), "headers", "entity", "names")
    # One row per landed file: the file list decides which tables are replaced.
    summary = report.collect()
    bad = [r["file_name"] for r in summary
           if r["headers"] != 1 or r["entity"] not in ENTITY_NAMES]
    if bad:
        raise RefreshFailed(f"unreadable extract files: {sorted(bad)[:10]}")
    for r in summary:
        columns, entity = {n for n in r["names"] if n}, ENTITIES[r["entity"]]
        if entity.key not in columns:
            raise RefreshFailed(f"{r['file_name']} has no column {entity.key}")
        if columns - set(entity.columns):
            _log.warning("%s has unknown columns: %s", r["file_name"], sorted(columns - set(entity.columns)))
    records = raw_rows_from_extracts(lines, stamp, width)
    wh.publish_tables({ENTITIES[e].raw_table: raw_table_rows(records, e)
                       for e in sorted({r["entity"] for r in summary})}, "raw")
    rows = [(r["file_name"], r["table_name"], int(r["rows"])) for r in summary]
    return spark.createDataFrame(rows, "file_name string, table_name string, rows bigint")


def attach_raw_folder(wh: Warehouse, folder: str, entities: Iterable[str] = tuple(ENTITIES), keep_ingested: bool = False) -> None:
    """Register ``raw_<entity>.parquet`` files of ``folder`` as the raw layer, without copying.

    With ``keep_ingested``, raw tables that the warehouse wrote itself stay and
    are shown again if the catalog has lost them.
    """
    with wh.step():
        for e in (ENTITIES[name] for name in entities):
            ingested = wh.written_version("raw", e.raw_table) if keep_ingested else None
            wh.attach_table("raw", e.raw_table, ingested or f"{folder}/{e.raw_table}.parquet")


def latest_load_day(raw: RawTables) -> str:
    """The UTC day of the latest load of any raw table."""
    # One value per raw table.
    return max(df.agg(F.max(LOADED_AT)).first()[0] or "" for _, df in raw.items())[:10]


def show_raw_loads(wh: Warehouse, folder: str, day: str, inclusive: bool = True) -> None:
    """Publish the raw tables of ``folder`` as views of the loads up to a day, with or without that day."""
    with wh.step():
        for e in ENTITIES.values():
            wh.publish_view("raw", e.raw_table, (f"SELECT * FROM parquet.`{folder}/{e.raw_table}.parquet` "
                                                 f"WHERE substr({LOADED_AT}, 1, 10) {'<=' if inclusive else '<'} '{day}'"))


def publish_staging(wh: Warehouse) -> Staged:
    """Publish the five staging views over the raw layer and return them."""
    with wh.step():
        for e in ENTITIES.values():
            wh.publish_view("staging", e.model, staging_view_sql(e, wh.qualified("raw", e.raw_table)))
    return Staged(**{n: wh.table("staging", e.model) for n, e in ENTITIES.items()})


def build_star_schema(wh: Warehouse, staged: Staged, as_of: dt.date | str | None = None) -> DataFrame:
    """Rebuild the six marts as analytics tables; returns table_name and rows.

    Each mart is written from staging; no mart reads another mart.  The
    staged models are first written once as a snapshot under the warehouse
    root (several marts read each of them), which cuts lineage and means a
    lost executor never forces a dedup again.
    """
    counts, _ = _build_marts(wh, staged, as_of)
    return wh.spark.createDataFrame(counts, "table_name string, rows bigint")


def _build_marts(wh: Warehouse, staged: Staged, as_of) -> tuple[list[tuple[str, int]], Staged]:
    snapshot = snapshot_staged(wh.spark, staged, f"{wh.root}/_build/{run_token()}")
    counts = list(wh.publish_tables(dict(build_star(snapshot, as_of).items()),
                                    "analytics").items())
    return counts, snapshot


def row_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_after, added and removed.

    Rows pair off one to one when all their columns agree, NULL with NULL, so
    copies count.  They are compared by a 128-bit digest, which is shorter
    than the rows, and each task first counts its own copies.
    """
    # JSON leaves out a NULL's column, so no two different rows have the same text.
    row = F.unhex(F.md5(F.to_json(F.struct(*after.columns)))).alias("row")
    sides = after.select(row, F.lit(1).alias("side"))
    if before is not None:
        sides = sides.unionByName(before.select(row, F.lit(-1).alias("side")))
    counted = sides.groupBy("row").agg(F.count_if(F.col("side") < 0).alias("old"), F.count_if(F.col("side") > 0).alias("new"))
    more = F.col("new") - F.col("old")
    figures = {"rows_before": F.col("old"), "rows_after": F.col("new"), "added": F.greatest(more, F.lit(0)), "removed": F.greatest(-more, F.lit(0))}
    return counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in figures.items()])


def refresh_marts(wh: Warehouse, as_of: dt.date | str | None = None) -> DataFrame:
    """Rebuild the marts from the published staging views in place of those that
    stand there; returns table_name, rows_before, rows_after, added and removed."""
    return refreshed_marts(wh, as_of)[0]


def refreshed_marts(wh: Warehouse, as_of: dt.date | str | None = None) -> tuple[DataFrame, Staged]:
    """What ``refresh_marts`` does and returns, with the staged rows that the marts were built from."""
    earlier = {name: wh.written_version("analytics", name) for name in MART_NAMES}
    counts, staged = _build_marts(wh, Staged(**{n: wh.table("staging", e.model) for n, e in ENTITIES.items()}), as_of)
    # All rows of a mart that is new are added ones.
    rows = [(name, 0, n, n, 0) for name, n in counts if not earlier[name]]
    changes = [row_changes(wh.spark.read.parquet(location), wh.table("analytics", name)).select(F.lit(name).alias("table_name"), "*")
               for name, location in earlier.items() if location]
    if changes:
        rows += reduce(DataFrame.unionByName, changes).collect()
    # One row per mart, kept so that later refreshes don't change it.
    return wh.spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, added bigint, removed bigint"), staged


def published_star(wh: Warehouse):
    from carestar.plans.marts import Star
    return Star(**{name: wh.table("analytics", name) for name in MART_NAMES})


def _row_count(wh: Warehouse, layer: str, name: str) -> DataFrame:
    """The number of rows of a relation.  A staged model has one per raw key, so
    only the key column is read for it."""
    for e in ENTITIES.values():
        if (layer, name) == ("staging", e.model):
            return wh.table("raw", e.raw_table).agg(F.countDistinct(e.key).alias("rows"))
    return wh.table(layer, name).agg(F.count(F.lit(1)).alias("rows"))


def table_catalog(wh: Warehouse) -> DataFrame:
    """Every relation of the three layers with its columns, types and row count."""
    spark = wh.spark
    relations = ([("raw", e.raw_table, "table") for e in ENTITIES.values()] +
                 [("staging", e.model, "view") for e in ENTITIES.values()] +
                 [("analytics", m, "table") for m in MART_NAMES])
    columns = []
    counts = None
    for layer, name, kind in relations:
        df = wh.table(layer, name)
        for pos, field in enumerate(df.schema.fields, start=1):
            columns.append((layer, name, kind, field.name.lower(), pos, field.dataType.simpleString()))
        c = _row_count(wh, layer, name).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("relation"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    meta = spark.createDataFrame(columns, "layer string, relation string, kind string, "
                                          "column_name string, position int, data_type string")
    # One count row per relation of the fixed model list: safe to broadcast.
    return meta.join(F.broadcast(counts), ["layer", "relation"], "left").select(
        "layer", "relation", "kind", "column_name", "position", "data_type", "rows")


def run_checks(wh: Warehouse, staged: Staged | None = None) -> DataFrame:
    """The check report of the published tables.

    ``staged`` may hold the rows that the marts were built from; without it the
    published staging views are read.  Raises ``RefreshFailed`` with the
    report when a check fails.
    """
    staged = staged or Staged(**{n: wh.table("staging", e.model) for n, e in ENTITIES.items()})
    rows = quality.quality_report(staged, published_star(wh)).collect()
    report = wh.spark.createDataFrame(
        [tuple(r) for r in rows],
        "model string, column_name string, check_name string, failures bigint, passed boolean")
    failed = [f"{r['model']}.{r['column_name']}:{r['check_name']}" for r in rows if not r["passed"]]
    if failed:
        raise RefreshFailed(f"{len(failed)} checks failed: {failed[:10]}", report)
    return report


def refresh_all(wh: Warehouse, lines: DataFrame | None = None,
                as_of: dt.date | str | None = None, loaded_at: str | None = None) -> DataFrame:
    """Ingest (when extract lines are given), stage, build marts, check.

    Returns the check report of the tables built.  A failing step raises
    ``RefreshFailed`` and stops the run; so do failed checks, after publishing.
    """
    steps = []
    try:
        if lines is not None:
            steps.append("ingest")
            ingest_raw_extracts(wh, lines, loaded_at)
        steps.append("staging")
        staged = publish_staging(wh)
        steps.append("marts")
        _, snapshot = _build_marts(wh, staged, as_of)
        steps.append("checks")
        return run_checks(wh, snapshot)
    except RefreshFailed:
        raise
    except Exception as exc:
        raise RefreshFailed(f"step '{steps[-1] if steps else 'start'}' failed: {exc}") from exc
