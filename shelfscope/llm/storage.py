"""Tables that the corpus operators keep between their steps.

They lie in the shared folder that the cluster names in ``spark.checkpoint.dir``: every executor
reads them, and a lost executor costs the tasks it ran, not the steps before. Each run writes to
a new folder, so runs side by side don't meet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources.sinks import shared_folder

#: Rows of a few numbers that may be sent to every executor; beyond it, joins shuffle.
BROADCAST_ROWS = 1_000_000


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job``."""
    return f"{shared_folder(spark)}/shelfscope/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df``, written to ``folder`` and read from there."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for a broadcast if it has at most ``rows`` rows. Count a stored table."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't among ``ids`` (a stored column ``doc_id``).

    Dropped ids are the shorter list in a filter that keeps most documents, and as long as they
    fit in a broadcast, no text is shuffled.
    """
    return docs.join(small(ids), "doc_id", "left_anti").select(*docs.columns)
