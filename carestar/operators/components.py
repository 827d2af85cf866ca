"""Which rows belong together when links between them are followed to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.session import fresh_run_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, first) for every node of ``links`` (a, b) that is linked with
    another; ``first`` is the smallest node that links reach.

    Each step takes the smallest label among a node's neighbours and then that
    label's own label, so long chains shorten by half.  Steps are written to the
    shared checkpoint folder: plans stay short and lost executors cost no step.
    """
    spark, base = links.sparkSession, fresh_run_dir(links.sparkSession, "linked_groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    both = stored(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                  .union(links.select("b", "a")).where("node != other").distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.min("other").alias("other"))
                    .select("node", F.least("node", "other").alias("first"), F.lit(True).alias("moved")), "0")
    step = 0
    while not labels.where("moved").isEmpty():
        step += 1
        known = labels.select("node", "first")
        near = (both.join(known.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("first").alias("near")))
        beyond = known.select(F.col("node").alias("near"), F.col("first").alias("beyond"))
        labels = stored(
            known.join(near, "node").withColumn("near", F.least("first", "near")).join(beyond, "near", "left")
            .select("node", F.least("near", "beyond").alias("now"), "first")
            .select("node", F.col("now").alias("first"), (F.col("now") < F.col("first")).alias("moved")), str(step))
    return labels.select("node", "first")
