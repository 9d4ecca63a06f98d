"""The corpus operators over the tables of a folder.

Each job takes ``(spark, folder)`` and reads whole tables ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.exact_dedup import exact_duplicates
from shelfscope.llm.language import predict_languages, train_language_model
from shelfscope.llm.line_dedup import delete_repeated_passages
from shelfscope.llm.manifest import folded, prove, row_digest
from shelfscope.llm.mixing import mix_by_rank
from shelfscope.llm.near_dedup import near_duplicates
from shelfscope.llm.packing import pack
from shelfscope.llm.quality import score_quality, train_quality_model
from shelfscope.llm.quality_rules import apply_quality_rules, train_quality_rules
from shelfscope.llm.shards import byte_shards
from shelfscope.llm.storage import new_folder, stored
from shelfscope.llm.token_alignment import align_tokens, score_links
from shelfscope.llm.url_filter import Rule, judge_urls
from shelfscope.llm.vector_search import nearest, quantized
from shelfscope.sources.tables import table_path

URL_RULES = [
    Rule("block", "net/"),
    Rule("allow", "example.net/en/"),
    Rule("block", "example.com/de/"),
    Rule("allow", "org/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays, and how many copies there are."""
    found = exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    cut = delete_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "text", "removed_words")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the class of near copies that it belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def _in_fold(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", _in_fold(3, 1).alias("held_out"))
    model = train_language_model(docs.where("not held_out"))
    return predict_languages(docs, model).drop("text", "lang")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", _in_fold(4, 2).alias("held_out"))
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train_quality_model(docs, labels.where(~_in_fold(4, 2)))
    scored = score_quality(docs, model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to each vector whose id is a multiple of 100."""
    vectors = quantized(_table(spark, folder, "embeddings"))
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    placed = byte_shards(_table(spark, folder, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mix_by_rank(_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by its address."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def padded_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences in padded batches of like length."""
    return pack(_table(spark, folder, "documents"))


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer match in every document.

    ``tokenizers`` is the folder of their files, by default the one that TOKENIZER_DIR names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        _table(spark, folder, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model"
    )
    digest = F.when(F.col("n_first") > 0, F.sha2("groups", 256)).otherwise("")
    kept = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), new_folder(spark, "token-links"))
    return score_links(kept).select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), F.col("n_links").alias("n_groups"),
        "n_links", "n_best", "count_sum", "groups_sha256",
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A digest of all documents, and for each the proof that it is among them.

    The proofs are then tried on documents as they might come back: one in seven has a wrong number
    of characters and must fail.
    """
    docs = _table(spark, folder, "documents")
    before, after = [F.col("doc_id"), F.col("source"), F.col("lang")], F.col("text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.withColumn("leaf", row_digest(*before, F.col("n_chars"), after)).select(
        "doc_id", "lang", "leaf",
        F.when(changed, row_digest(*before, F.col("n_chars") + 1, after)).otherwise(F.col("leaf")).alias("received"),
    )
    proved = prove(rows, F.col("lang"), F.col("doc_id"), F.col("leaf"))
    siblings = F.array_join(F.zip_with("before", "after", lambda a, b: F.concat(a, b)), "")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("before"), F.col("after")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repeats for every document, and whether it is worth keeping."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    judged = apply_quality_rules(docs, train_quality_rules(docs, labels))
    return judged.select(*[c for c in judged.columns if c != "chance"])
