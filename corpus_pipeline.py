"""Clean a text corpus for training and encode it.

Each stage takes (spark, docs, folder), where docs has the columns of the
``documents`` table and folder holds the other tables, and works on everything
that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import decontamination, near_duplicates, repeated_passages, subword_pieces, toxicity
from carestar.llm.storage import shuffle_joined
from carestar.session import fresh_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't rejected; those without one stay."""
    return shuffle_joined(docs, rejected.select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    field = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, toxicity.score(docs, field).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicate_components(docs).where("NOT kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a passage of 50 words or more in its first document only.  All
    other text stays as it is, line breaks and indentation included."""
    cut = repeated_passages.remove_repeated_passages(docs, carry=("lang", "source", "n_chars"), layout=True)
    changed = F.col("n_removed") > 0
    return cut.select(
        "doc_id", F.when(changed, F.col("kept_text")).otherwise(F.col("text")).alias("text"), "row.lang", "row.source",
        F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("row.n_chars")).alias("n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, decontamination.contamination(docs, benchmark).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Subword pieces of each text, by the model in the folder that TOKENIZER_DIR names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], subword_pieces.MODEL_FILE)
    return subword_pieces.encode_documents(docs, subword_pieces.read_pieces(model_file))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("subword pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written
    to the shared checkpoint folder and read by the next."""
    docs, base = spark.read.parquet(f"{folder}/documents.parquet"), fresh_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
