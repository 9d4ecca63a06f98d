"""From raw documents to padded training batches, in five stages.

Each stage takes all that the one before it kept. Its result is written, and the next stage reads
it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.exact_dedup import drop_exact_duplicates
from shelfscope.llm.language import predict_languages, train_language_model
from shelfscope.llm.mixing import mix_by_rank
from shelfscope.llm.near_dedup import drop_near_duplicates
from shelfscope.llm.packing import pack
from shelfscope.llm.storage import new_folder, small, stored
from shelfscope.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that no language's model fits."""
    judged = predict_languages(docs, train_language_model(docs))
    return judged.where("not rejected").select(*docs.columns)


def one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of equal texts."""
    return drop_exact_duplicates(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    copies = stored(
        mix_by_rank(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")),
        new_folder(spark, "mix-copies"),
    )
    read = docs.join(small(copies), F.col("doc_id").eqNullSafe(F.col("_id")))
    return read.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select(*docs.columns)


def padded_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put all documents into padded batches."""
    return pack(docs)


STAGES = [
    ("known language", known_language),
    ("one of copies", one_of_copies),
    ("one of near copies", one_of_near_copies),
    ("mixed sources", mixed_sources),
    ("padded batches", padded_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
