"""Publishing tables and views into the raw, staging and analytics layers.

A layer is a catalog database whose tables live under one root folder.
Publishing a table writes a new version folder and then points the catalog
table at it, so a full replacement is one atomic switch, readers never see a
half-written table, and no earlier file is deleted by the job.  Every switch
is appended to a small commit log under the root, from which a new session
re-attaches the latest versions.
"""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestar.session import path_exists, run_token

LAYERS = ("raw", "staging", "analytics")
COMMIT_SCHEMA = ("layer string, name string, kind string, location string, "
                 "definition string, committed_at string")


class Warehouse:
    """Tables and views of the layers under ``root``.

    Each layer is a catalog database named ``prefix`` and the layer.  Warehouses
    that one catalog holds side by side need different prefixes.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._written: dict[tuple[str, str], str] = {}
        self._replaced: list[str] = []
        self._pending: list[tuple] = []
        self._depth = 0
        self._layers: set[str] = set()

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    def qualified(self, layer: str, name: str) -> str:
        """The relation's name for SQL text."""
        return f"`{self.prefix}{layer}`.`{name}`"

    def ensure_layer(self, layer: str) -> None:
        if layer in self._layers:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}` "
                       f"LOCATION '{self.root}/{layer}'")
        self._layers.add(layer)

    @contextmanager
    def step(self):
        """Group publications: their commit records are written once, at the end.

        If the step fails, the catalog may already show some new versions in
        this session, but the log (what a new session attaches) never does.
        """
        self._depth += 1
        before = len(self._pending)
        try:
            yield self
        except BaseException:
            del self._pending[before:]
            raise
        finally:
            self._depth -= 1
        if self._depth == 0:
            self._flush()

    def _flush(self) -> None:
        if self._pending:
            rows, self._pending = self._pending, []
            self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode(
                "append").parquet(self.commit_log)

    def _record(self, layer: str, name: str, kind: str, location: str | None,
                definition: str | None) -> None:
        stamp = datetime.now(timezone.utc).isoformat()
        self._pending.append((layer, name, kind, location, definition, stamp))
        if self._depth == 0:
            self._flush()

    def _existing_kind(self, layer: str, name: str) -> str | None:
        """'VIEW', another table type, or None when the catalog has no such relation."""
        try:
            return self.spark.catalog.getTable(self.qualified(layer, name)).tableType
        except AnalysisException:
            return None

    def _register_table(self, layer: str, name: str, location: str,
                        schema: StructType | None = None) -> None:
        """Point ``layer.name`` at ``location``; external files are never dropped.

        A table whose columns stay the same is switched in place, so readers
        always find it; only one with other columns is created anew.

        With ``schema`` (known when the job wrote the files) the catalog skips
        reading the Parquet footers back.
        """
        self.ensure_layer(layer)
        qualified = self.qualified(layer, name)
        kind = self._existing_kind(layer, name)
        if kind not in (None, "VIEW") and schema is not None and self._same_columns(qualified, schema):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(qualified)
            return
        if kind is not None:
            self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {qualified}")
        columns = ""
        if schema is not None:
            columns = " (" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                                      for f in schema.fields) + ")"
        self.spark.sql(f"CREATE TABLE {qualified}{columns} USING parquet LOCATION '{location}'")

    def _same_columns(self, qualified: str, schema: StructType) -> bool:
        old = self.spark.table(qualified).schema
        return [(f.name, f.dataType) for f in old] == [(f.name, f.dataType) for f in schema]

    def _register_view(self, layer: str, name: str, sql: str) -> None:
        self.ensure_layer(layer)
        qualified = self.qualified(layer, name)
        kind = self._existing_kind(layer, name)
        if kind is not None and kind != "VIEW":
            self.spark.sql(f"DROP TABLE {qualified}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {sql}")

    def _write_version(self, df: DataFrame, layer: str, name: str) -> tuple[str, int, StructType]:
        """Write ``df`` to a new version folder; the row count is observed
        during the write, so the data is read once."""
        location = f"{self.root}/{layer}/{name}/v={run_token()}"
        obs = Observation(f"rows_{layer}_{name}_{run_token()}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location, compression="zstd")
        return location, int(obs.get["rows"]), df.schema

    def publish_table(self, df: DataFrame, layer: str, name: str) -> int:
        """Write ``df`` as the new version of ``layer.name``; returns its row count."""
        return self.publish_tables({name: df}, layer)[name]

    def publish_tables(self, tables: dict[str, DataFrame], layer: str) -> dict[str, int]:
        """Write several tables as one step; returns their row counts.

        The writes are independent jobs submitted together so the scheduler
        overlaps them; the catalog switches only after every write succeeded,
        so a failed write leaves all previous versions in place.
        """
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = {name: pool.submit(self._write_version, df, layer, name)
                       for name, df in tables.items()}
            written = {name: f.result() for name, f in futures.items()}
        with self.step():
            for name, (location, _, schema) in written.items():
                self._register_table(layer, name, location, schema)
                self._record(layer, name, "table", location, None)
                if (layer, name) in self._written:
                    self._replaced.append(self._written[layer, name])
                self._written[layer, name] = location
        return {name: rows for name, (_, rows, _) in written.items()}

    def attach_table(self, layer: str, name: str, location: str) -> None:
        """Register existing Parquet data as ``layer.name`` without copying it."""
        self._register_table(layer, name, location)
        self._record(layer, name, "table", location, None)

    def publish_view(self, layer: str, name: str, sql: str) -> None:
        """Create or replace the view ``layer.name``; it follows its sources."""
        self._register_view(layer, name, sql)
        self._record(layer, name, "view", None, sql)

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def _latest(self) -> dict[tuple[str, str], Row]:
        """The last committed version of every relation."""
        if not path_exists(self.spark, self.commit_log):
            return {}
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_log)
        # One row per relation of the layers.
        latest = log.groupBy("layer", "name").agg(F.max_by(F.struct("kind", "location", "definition"), "committed_at").alias("c"))
        return {(r["layer"], r["name"]): r for r in latest.select("layer", "name", "c.*").collect()}

    def written_version(self, layer: str, name: str) -> str | None:
        """The folder of the table's last version, if this warehouse wrote one."""
        found = self._latest().get((layer, name))
        inside = found is not None and (found["location"] or "").startswith(f"{self.root}/")
        return found["location"] if inside else None

    def superseded_versions(self) -> list[str]:
        """Folders of table versions that no relation shows any more, oldest first."""
        if not path_exists(self.spark, self.commit_log):
            return []
        current = {r["location"] for r in self._latest().values()}
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_log).where(F.col("location").startswith(f"{self.root}/"))
        return [r["location"] for r in log.orderBy("committed_at").select("location").collect() if r["location"] not in current]

    def remove_replaced(self) -> int:
        """Delete the table versions that this object wrote and then replaced; returns their number.

        Queries that still read them fail, so call this when none runs.
        Versions of earlier runs stay; ``superseded_versions`` lists them.
        """
        jvm, configuration = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for location in self._replaced:
            path = jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(configuration).delete(path, True)
        done, self._replaced = len(self._replaced), []
        return done

    def reattach(self) -> list[tuple[str, str, str]]:
        """Register the latest committed version of every relation in this session."""
        attached = []
        for r in sorted(self._latest().values(), key=lambda r: (r["kind"] == "view", r["layer"], r["name"])):
            if r["kind"] == "table":
                self._register_table(r["layer"], r["name"], r["location"])
            else:
                self._register_view(r["layer"], r["name"], r["definition"])
            attached.append((r["layer"], r["name"], r["kind"]))
        return attached
