"""Intermediate results that outlive a lost executor, and joins that spare the driver."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import Column, DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, written to the session's checkpoint folder, so that later
    steps neither recompute them nor depend on the executor that made them.

    The folder is the session's own (``spark.checkpoint.dir``).  Where none is
    set, a local session gets a temporary one and a cluster gets an error,
    because machines of a cluster don't share temporary folders.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir", None)
        if not folder:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
            folder = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def shuffle_joined(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` for sides that both grow with the input.

    A broadcast would gather one side in the driver's memory, and a plan with
    several of them holds all at once.
    """
    return left.join(right.hint("merge"), on, how)
