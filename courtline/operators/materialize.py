"""Cutting lineage of small intermediates that several branches of a plan read.

When one intermediate feeds several branches that each prune it differently,
Spark cannot reuse its shuffle and recomputes it per branch, JSON parsing of
page bodies included. A reliable checkpoint writes it once to the session's
shared checkpoint folder; every branch then reads the written copy, and a
lost executor re-reads files instead of recomputing from the landed data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtline.session import new_work_path, shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a table in the shared folder and read it back.

    For loops: a checkpoint keeps the size that the optimizer guessed, which
    grows with every join of a loop, while a table has the size of its files.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
