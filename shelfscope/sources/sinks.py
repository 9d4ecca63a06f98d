"""Where jobs write, and the writers for tables, reports and named results.

Written tables live under the shared folder that the cluster names in ``spark.checkpoint.dir``
(every executor can read it). Writing a result and reading it back also cuts a long lineage, so
a lost executor recomputes from the written files instead of from the raw scans.
"""

from __future__ import annotations

import hashlib
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; it must be set."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder, so ``DataFrame.checkpoint`` works."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def output_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for ``job`` run over ``inputs``.

    The same job over the same inputs always writes to the same place, so a rerun replaces (or,
    for streams, resumes) its own output and never touches another job's.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/shelfscope/{job}/{digest}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as one JSON document per row, keeping null fields."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def nested_summary(statistics: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Reshape a (statistic, col1, col2, ...) table to one row of ``{column: {statistic: value}}``.

    The input is small (one row per statistic); the result is one row.
    """
    per_column = [
        F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(c)))).alias(c)
        for c in columns
    ]
    return statistics.agg(*per_column)


def save_result(spark: SparkSession, result: DataFrame, folder: str, name: str) -> DataFrame:
    """Save a small result under ``name`` as JSON, null fields kept, and return it.

    The result is a report of a few rows; it is computed once, kept as a local table and
    written from there, so saving it does not run the job a second time.
    """
    rows = result.collect()
    saved = spark.createDataFrame(rows, result.schema)
    write_json(saved, f"{folder}/{name}")
    return saved


def save_task(spark: SparkSession, result: DataFrame, tables_folder: str, name: str) -> DataFrame:
    """Save a catalogue task's result under its name (``task_1`` …) beside the other tasks run
    over the same tables."""
    return save_result(spark, result, output_path(spark, "catalog_task_reports", tables_folder), name)
