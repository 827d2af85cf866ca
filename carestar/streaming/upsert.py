"""Incremental merge of raw appointment loads into a persistent staged table.

A load is one pair of ``_loaded_at`` and ``_source_file``.  Applying loads
appends the rows of each that win staging's dedup order among the new ones, so
a load writes in proportion to its own size; reading keeps the winner of all
appended rows.  Keeping a winner is associative and idempotent: loads applied
late, in another order, several at once or twice give the same table.

Each write goes to a new folder that also lists its loads, and counts from the
moment a row of the commit log names it.  A run that stops before that changes
nothing, and the next run applies whatever load no commit lists.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.dedup import dedup_latest
from carestar.plans.staging import APPOINTMENTS, LOADED_AT, SOURCE_FILE, Entity
from carestar.session import path_exists, run_token

COMMIT_SCHEMA = "seq bigint, folder string, replaces_earlier boolean, committed_at string"
LOAD = [LOADED_AT, SOURCE_FILE]


class MergedTable:
    """A persistent table of dedup winners for one entity, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, entity: Entity = APPOINTMENTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.entity = entity

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> list:
        """The commits that hold the table: the last compaction and those after it."""
        if not path_exists(self.spark, self._log):
            return []
        commits = self.spark.read.parquet(self._log).orderBy("seq").collect()
        bases = [k for k, c in enumerate(commits) if c["replaces_earlier"]]
        return commits[bases[-1] if bases else 0:]

    def _read(self, part: str, columns: list[str]) -> DataFrame:
        schema = ", ".join(f"`{c}` string" for c in columns)
        folders = [f"{c['folder']}/{part}" for c in self._commits()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def applied_loads(self) -> DataFrame:
        """(_loaded_at, _source_file) of every load applied so far."""
        return self._read("loads", LOAD)

    def winners(self) -> DataFrame:
        """The kept raw row of every key."""
        return self._deduplicated(self._read("rows", [*self.entity.columns, *LOAD]))

    def staged(self) -> DataFrame:
        """The table in staged form: the entity's staging rules over the winners."""
        return self.winners().selectExpr(*self.entity.projection())

    def _deduplicated(self, rows: DataFrame) -> DataFrame:
        return dedup_latest(rows.select(*self.entity.columns, *LOAD), self.entity.key, LOADED_AT,
                            self.entity.tiebreak)

    def _commit(self, rows: DataFrame, folder: str, replaces_earlier: bool) -> None:
        rows.write.parquet(f"{folder}/rows")
        commits = self._commits()
        row = (commits[-1]["seq"] + 1 if commits else 0, folder, replaces_earlier,
               datetime.now(timezone.utc).isoformat())
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._log)

    def append(self, raw: DataFrame, loads: DataFrame) -> int:
        """Append the rows of ``raw`` that belong to ``loads``; returns the number of loads."""
        folder = f"{self.root}/data/{run_token()}"
        loads.select(*LOAD).distinct().write.parquet(f"{folder}/loads")
        written = self.spark.read.schema(f"{LOADED_AT} string, {SOURCE_FILE} string").parquet(f"{folder}/loads")
        count = written.count()
        if count:
            self._commit(self._deduplicated(raw.join(written, LOAD, "left_semi")), folder, False)
        return count

    def compact(self) -> None:
        """Rewrite the table as one set of files, so that reads no longer meet superseded rows."""
        folder = f"{self.root}/data/{run_token()}"
        self.applied_loads().distinct().write.parquet(f"{folder}/loads")
        self._commit(self.winners(), folder, True)


def apply_loads(table: MergedTable, raw: DataFrame) -> int:
    """Apply every load of ``raw`` that the table doesn't list yet, however old
    it is; returns their number."""
    return table.append(raw, raw.select(*LOAD).distinct().join(table.applied_loads(), LOAD, "left_anti"))


def reapply_load(table: MergedTable, raw: DataFrame, loaded_at: str) -> None:
    """Merge one load again (for repairs); the table does not change."""
    table.append(raw, raw.where(F.col(LOADED_AT) == loaded_at))
