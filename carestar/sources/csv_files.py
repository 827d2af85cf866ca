"""Loading folders of CSV extract files into the raw text tables.

Extracts list their columns in any order, while Spark binds the columns of
several files by position.  So the first line of every file is read first, and
files with the same header are then read together: the number of scans depends
on the number of different headers, not of files.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.plans.staging import ENTITIES, LOADED_AT, SOURCE_FILE, Entity
from carestar.sources.extracts import ENTITY_NAMES, NULL_TOKENS
from carestar.sources.layers import Warehouse

_log = logging.getLogger(__name__)

#: Files whose first lines are read at a time.
READERS = 16
REPORT = "table_name string, file_name string, rows bigint, missing_values bigint"


def list_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> list[str]:
    """Paths of the files in ``folder`` matching ``glob``, sorted.

    Spark's own readers pass over empty files, so the file system is asked:
    an empty extract has no header and must be noticed.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(folder, glob)
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(path.toString() for path in jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found) or [])


def file_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names of one file, in lower case; only its first line is read."""
    jvm = spark.sparkContext._jvm
    location = jvm.org.apache.hadoop.fs.Path(path)
    stream = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(location)
    try:
        # This reads bytes as Latin-1.
        line = (stream.readLine() or "").encode("latin-1").decode("utf-8-sig")
    finally:
        stream.close()
    return tuple(name.strip().lower() for name in next(csv.reader([line]), []))


def csv_text_scan(spark: SparkSession, folder: str, glob: str, names: tuple[str, ...], multi_line: bool = True) -> DataFrame:
    """Files of a folder with the same header as one table of text, with their base name as ``_source_file``.

    A field opening with a double quote runs to its closing quote, over line
    breaks too, and a doubled quote inside stands for one quote.  So each file
    is read by one task; without ``multi_line``, large files are split, but
    quoted fields must not hold line breaks.  Where lines end with a carriage
    return and a line feed, line breaks inside fields come as a line feed.
    """
    by_place = ", ".join(f"_{k} string" for k in range(len(names)))
    df = (spark.read.schema(by_place).option("header", True).option("escape", '"').option("multiLine", multi_line)
          .option("mode", "PERMISSIVE").option("pathGlobFilter", glob).csv(folder))
    return df.select(*[F.col(f"_{k}").alias(name) for k, name in enumerate(names) if name],
                     F.col("_metadata.file_name").alias(SOURCE_FILE))


def null_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS,
                skip: Iterable[str] = (SOURCE_FILE, LOADED_AT)) -> DataFrame:
    """Empty fields and missing-value tokens become NULL (exact, case-sensitive)."""
    keep = set(skip)
    values = list(tokens)
    return df.select(*[F.col(c) if c in keep else F.when(~F.col(c).isin(*values), F.col(c)).alias(c)
                       for c in df.columns])


def _checked_header(path: str, names: tuple[str, ...], entity: Entity) -> tuple[str, ...]:
    named = [n for n in names if n]
    if entity.key not in named:
        raise ValueError(f"{path} has no column {entity.key}")
    if len(set(named)) < len(named):
        raise ValueError(f"{path} repeats a column name")
    if set(named) - set(entity.columns):
        _log.warning("%s has unknown columns: %s", path, sorted(set(named) - set(entity.columns)))
    return names


def raw_rows_from_files(spark: SparkSession, folder: str, headers: dict[str, tuple[str, ...]], entity: Entity,
                        loaded_at: str, multi_line: bool = True) -> DataFrame:
    """The rows of the entity's raw table, given the column names of each of its files in ``folder``."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for file_name, names in headers.items():
        groups.setdefault(_checked_header(file_name, names, entity), []).append(file_name)
    rows = None
    for names, own in groups.items():
        df = null_tokens(csv_text_scan(spark, folder, f"{entity.name}_*", names, multi_line))
        # Spark applies this to the list of files, so the others aren't opened.
        df = df.where(F.col(SOURCE_FILE).isin(own))
        part = df.select(*[F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in entity.columns],
                         F.lit(loaded_at).alias(LOADED_AT), SOURCE_FILE)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def load_csv_extracts(wh: Warehouse, folder: str, loaded_at: str | None = None, expected: Iterable[str] = (),
                      glob: str = "*.csv", multi_line: bool = True) -> DataFrame:
    """Load every extract file in ``folder`` into its entity's raw table.

    The entity is the file name up to the first underscore.  A raw table with
    at least one file is fully replaced by its files' rows, stamped with one
    load instant; the others stay.  Returns table_name, file_name, rows and
    missing_values (NULLs among the data values) per file, files without
    records included.

    Fails before anything is written when a file named in ``expected`` is
    missing, a file belongs to no known entity, or its header is missing, lacks
    the key column or repeats a name.
    """
    spark = wh.spark
    stamp = loaded_at or datetime.now(timezone.utc).isoformat(timespec="microseconds")
    paths = {path.rsplit("/", 1)[-1]: path for path in list_files(spark, folder, glob)}
    missing = sorted(set(expected) - set(paths))
    if missing:
        raise FileNotFoundError(f"{len(missing)} extract files are missing in {folder}: {missing[:10]}")
    unknown = sorted(name for name in paths if name.split("_", 1)[0] not in ENTITY_NAMES)
    if unknown:
        raise ValueError(f"extract files of unknown entities: {unknown[:10]}")
    with ThreadPoolExecutor(READERS) as pool:
        headers = dict(zip(paths, pool.map(lambda path: file_header(spark, path), paths.values())))
    tables = {}
    for entity in (ENTITIES[name] for name in ENTITY_NAMES):
        own = {name: names for name, names in headers.items() if name.split("_", 1)[0] == entity.name}
        if own:
            tables[entity.raw_table] = (entity, raw_rows_from_files(spark, folder, own, entity, stamp, multi_line))
    wh.publish_tables({table: rows for table, (_, rows) in tables.items()}, "raw")

    files = spark.createDataFrame([("raw_" + name.split("_", 1)[0], name) for name in paths], "table_name string, file_name string")
    counts = spark.createDataFrame([], REPORT)
    for table, (entity, _) in tables.items():
        nulls = sum(F.col(c).isNull().cast("bigint") for c in entity.columns)
        counts = counts.unionByName(wh.table("raw", table).groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("missing_values")))
    return files.join(counts, ["table_name", "file_name"], "left").fillna(0, ["rows", "missing_values"])
