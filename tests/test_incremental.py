"""The appointment upsert and the streaming extract ingest."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carestar.plans.pipeline import ingest_raw_extracts
from carestar.plans.staging import APPOINTMENTS, ENTITIES, stage
from carestar.sources.extracts import LINE_SCHEMA, extract_parse
from carestar.sources.layers import Warehouse
from carestar.streaming.extract_stream import ingested_raw_table, ingested_records, publish_ingested_tables, start_extract_stream
from carestar.streaming.upsert import MergedTable, apply_loads, reapply_load


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_in_steps_equals_staging(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/raw_appointments.parquet")
    loads = [r[0] for r in raw.select("_loaded_at").distinct().orderBy("_loaded_at").collect()]
    table, want = MergedTable(spark, scratch), _sorted(stage(APPOINTMENTS, raw))
    # The first run lacks an early load, which arrives after later ones.
    late = F.col("_loaded_at") == loads[2]
    apply_loads(table, raw.where(~late & (F.col("_loaded_at") <= loads[len(loads) // 2])))
    apply_loads(table, raw.where(~late))
    assert apply_loads(MergedTable(spark, scratch), raw) == raw.where(late).select("_source_file").distinct().count()
    assert _sorted(table.staged()) == want
    reapply_load(table, raw, loads[3])
    table.compact()
    assert _sorted(table.staged()) == want
    assert apply_loads(table, raw) == 0


def test_upsert_ignores_a_run_that_stopped(spark, scratch):
    schema = ("appointment_id string, patient_id string, doctor_id string, appointment_date string, "
              "appointment_time string, reason_for_visit string, status string, "
              "_loaded_at string, _source_file string")
    # Made-up loads: a correction, a duplicate within a load and a NULL key.
    rows = [("A1", "P1", "D1", "2024-01-01", "8:00", "Routine visit", "Scheduled", "2024-01-01T06:00:00.000000+00:00", "a1.csv"),
            ("A1", "P1", "D1", "2024-01-01", "8:00", "Routine visit", "Completed", "2024-01-03T06:00:00.000000+00:00", "a3.csv"),
            ("A2", "P2", "D2", "2024-01-02", "9:00", "Follow-up", "No-show", "2024-01-02T06:00:00.000000+00:00", "a2.csv"),
            ("A2", "P2", "D2", "2024-01-02", "9:00", "Follow-up", "Cancelled", "2024-01-02T06:00:00.000000+00:00", "a2.csv"),
            (None, "P3", "D2", "2024-01-02", "9:00", "Follow-up", "Cancelled", "2024-01-02T06:00:00.000000+00:00", "a2.csv")]
    raw = spark.createDataFrame(rows, schema)
    raw.limit(1).write.parquet(f"{scratch}/data/unfinished/rows")
    table = MergedTable(spark, scratch)
    assert table.staged().count() == 0
    assert apply_loads(table, raw) == 3
    assert apply_loads(table, raw) == 0
    assert {(r.appointment_id, r.status) for r in table.staged().collect()} == {("A1", "Completed"), ("A2", "Cancelled")}


def _land(rows, folder, name):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"file_name": [r[0] for r in rows], "line_number": [r[1] for r in rows],
                      "line": [r[2] for r in rows]},
                     schema=pa.schema([("file_name", pa.string()), ("line_number", pa.int64()),
                                       ("line", pa.string())]))
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_stream_matches_batch_across_restarts(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    all_rows = sorted(map(tuple, lines.collect()), key=lambda r: (r[0], r[1]))
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    # Records of each file land before its header: bodies first, headers later.
    bodies = [r for r in all_rows if r[1] > 1]
    heads = [r for r in all_rows if r[1] == 1]
    half = len(bodies) // 2
    _land(bodies[:half], landing, "part0")
    start_extract_stream(spark, landing, sink, ckpt).awaitTermination()
    assert ingested_records(spark, sink).count() == 0
    _land(heads[:2], landing, "part1")
    start_extract_stream(spark, landing, sink, ckpt).awaitTermination()
    _land(bodies[half:], landing, "part2")
    _land(heads[2:], landing, "part3")
    start_extract_stream(spark, landing, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    start_extract_stream(spark, landing, sink, ckpt).awaitTermination()
    got = ingested_records(spark, sink)
    assert got.count() == got.distinct().count()
    assert _sorted(got) == _sorted(extract_parse(lines))
    patients = ingested_raw_table(spark, sink, "patients")
    assert patients.where(F.col("_source_file").isNull() | F.col("_loaded_at").isNull()).count() == 0


def test_streamed_raw_tables_equal_a_batch_ingest(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/extract_lines.parquet")
    rows = sorted(map(tuple, lines.collect()), key=lambda r: (r[0], r[1]))
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    streamed, batch = Warehouse(spark, f"{scratch}/s", "streamed_"), Warehouse(spark, f"{scratch}/b", "batch_")
    for k in range(3):
        _land(rows[k::3], landing, f"part{k}")
        start_extract_stream(spark, landing, sink, ckpt).awaitTermination()
        if k == 0:
            publish_ingested_tables(streamed, sink)
    ingest_raw_extracts(batch, lines)
    assert set(publish_ingested_tables(streamed, sink)) == {e.raw_table for e in ENTITIES.values()}
    for e in ENTITIES.values():
        columns = [*e.columns, "_source_file"]
        assert _sorted(streamed.table("raw", e.raw_table).select(*columns)) == _sorted(batch.table("raw", e.raw_table).select(*columns))


def test_a_batch_that_runs_again_adds_nothing(spark, scratch):
    """A stop between the batch's folder and the stream's own progress record makes Spark run the batch again."""
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    wide = ",".join(["doctor_id", *[f"c{k}" for k in range(90)]])
    _land([("doctors_1.csv", 2, "D1,x"), ("doctors_1.csv", 1, wide), ("doctors_1.csv", 3, "")], landing, "part0")
    start_extract_stream(spark, landing, sink, ckpt).awaitTermination()
    os.remove(f"{ckpt}/commits/0")
    os.remove(f"{ckpt}/commits/.0.crc")
    start_extract_stream(spark, landing, sink, ckpt).awaitTermination()
    assert [r.doctor_id for r in ingested_raw_table(spark, sink, "doctors").collect()] == ["D1"]
    assert ingested_records(spark, sink).count() == 91
