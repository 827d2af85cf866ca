"""Continuous ingest of extract lines into the raw tables as files land.

Lines are read as a stream; a file's lines may arrive over several micro-
batches and in any order.  Each batch binds its records to the headers known so
far by a join.  Records that come before their file's header are stored as they
are, and become rows in the batch that brings the header, so nothing waits in
memory.

A batch is one folder of the sink.  It is written under a name that readers
pass over and gets its own name when it is complete.  A batch that runs again
after a stop finds its folder and does nothing, so every record counts once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carestar.plans.staging import ENTITIES, LOADED_AT, SOURCE_FILE
from carestar.session import path_exists, run_token
from carestar.sources.extracts import (LINE_SCHEMA, bind_values, entity_of, explode_fields, header_lines, header_width,
                                       record_lines, with_header_names)
from carestar.sources.layers import Warehouse

#: A stored row is a header, a record waiting for its header, or a record with its fields.
HEADER, WAITING, RECORD = "header", "waiting", "record"
STORED = (f"file_name string, line_number bigint, line string, fields map<string,string>, {LOADED_AT} string, "
          f"{SOURCE_FILE} string, batch bigint, kind string, entity string")


def _stored(spark: SparkSession, sink: str, kind: str) -> DataFrame:
    """Rows of one kind in all complete batches."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(sink).where(F.col("kind") == kind)


def batch_rows(lines: DataFrame, headers: DataFrame, waiting: DataFrame, loaded_at: str) -> DataFrame:
    """What a batch of lines adds to the sink, given the headers and waiting records of earlier batches."""
    arrived = lines.where("line_number = 1").select("file_name", "line_number", "line")
    known = arrived.unionByName(headers.select(*arrived.columns))
    width = header_width(known)
    names = with_header_names(header_lines(known), width).select("file_name", "names")
    due = waiting.select("file_name", "line_number", "line").join(arrived, "file_name", "left_semi")
    bodies = record_lines(lines).unionByName(due).join(names, "file_name", "left")
    bound = F.col("names").isNotNull()
    records = bind_values(bodies, width).select(
        "file_name", "line_number", F.when(~bound, F.col("line")).alias("line"), F.when(bound, F.col("fields")).alias("fields"),
        F.when(bound, RECORD).otherwise(WAITING).alias("kind"))
    rows = records.unionByName(arrived.withColumn("kind", F.lit(HEADER)), allowMissingColumns=True)
    return rows.withColumns({LOADED_AT: F.lit(loaded_at), SOURCE_FILE: F.col("file_name"), "entity": entity_of(F.col("file_name"))})


def _add_batch(sink: str):
    def add(lines: DataFrame, batch: int) -> None:
        spark = lines.sparkSession
        if path_exists(spark, f"{sink}/batch={batch}"):
            return
        stamp = datetime.now(timezone.utc).isoformat(timespec="microseconds")
        lines.persist()
        unfinished = f"{sink}/_unfinished-{run_token()}"
        batch_rows(lines, _stored(spark, sink, HEADER), _stored(spark, sink, WAITING), stamp).write.partitionBy("kind", "entity").parquet(unfinished)
        lines.unpersist()
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(sink).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not files.rename(path(unfinished), path(f"{sink}/batch={batch}")):
            raise OSError(f"batch {batch} is written, but can't be named {sink}/batch={batch}")
    return add


def start_extract_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         file_glob: str | None = None) -> StreamingQuery:
    """Start the ingest of Parquet line files landing in the folder ``landing``.

    ``file_glob`` restricts the files read (for a folder shared with others).

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running.  ``checkpoint`` keeps the progress, so a restarted
    query resumes after the last complete batch; it belongs to this ``sink``
    and must not be used with another.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing).writeStream.foreachBatch(_add_batch(sink.rstrip("/"))).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_records(spark: SparkSession, sink: str) -> DataFrame:
    """All records so far as (file_name, line_number, column_name, value)."""
    return explode_fields(_stored(spark, sink, RECORD))


def ingested_raw_table(spark: SparkSession, sink: str, entity: str) -> DataFrame:
    """The rows of ``raw_<entity>`` so far, in table column order."""
    return _stored(spark, sink, RECORD).where(F.col("entity") == entity).selectExpr(*_raw_columns(entity))


def _raw_columns(entity: str) -> list[str]:
    return [*[f"fields['{c}'] AS `{c}`" for c in ENTITIES[entity].columns], LOADED_AT, SOURCE_FILE]


def publish_ingested_tables(wh: Warehouse, sink: str) -> list[str]:
    """Show the raw tables of the entities that have records; each follows the
    stream, so later batches need no new call.  Returns the tables' names."""
    found = {r["entity"] for r in _stored(wh.spark, sink, RECORD).select("entity").distinct().collect()}
    tables = [e for e in ENTITIES.values() if e.name in found]
    with wh.step():
        for e in tables:
            wh.publish_view("raw", e.raw_table, (f"SELECT {', '.join(_raw_columns(e.name))} FROM parquet.`{sink}` "
                                                 f"WHERE kind = '{RECORD}' AND entity = '{e.name}'"))
    return [e.raw_table for e in tables]
