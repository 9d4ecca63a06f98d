"""Features learned from processed products: title tokens, word vectors and category encodings.

Word vectors come from Spark ML's skip-gram ``Word2Vec`` (16 dimensions, window 5, one pass,
seed 102, words seen at least 100 times). The vocabulary and its counts are computed as an
ordinary grouped count first, so an input whose titles have no frequent word yields empty
results instead of a failed fit. Nearest words are found with the blocked exact search in
``operators.vectors``. Categories are indexed by frequency, one-hot encoded over every category
and projected onto their 15 leading principal components, which ``operators.onehot`` works out from
the categories' numbers of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import tokenize
from shelfscope.operators.joins import skew_join
from shelfscope.operators.onehot import one_hot_components
from shelfscope.operators.vectors import nearest_neighbours
from shelfscope.sources import tables
from shelfscope.sources.sinks import ensure_checkpoint_dir, save_task

VECTOR_SIZE = 16
MIN_COUNT = 100
WINDOW = 5
SEED = 102
TRAINING_PARTITIONS = 4
#: Word occurrences that one partition trains on; larger inputs get more partitions.
WORDS_PER_PARTITION = 50_000_000
NEIGHBOURS = 10
PCA_COMPONENTS = 15

_VOCAB_SCHEMA = "word string, occurrences bigint, vector array<double>"


# ---------------------------------------------------------------- tokens and word vectors


def with_tokens(products: DataFrame) -> DataFrame:
    return products.withColumn("tokens", tokenize(F.col("title")))


def title_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every processed title split into lower-case tokens at runs of white space."""
    return with_tokens(tables.product_processed(spark, folder)).select("asin", "title", "tokens")


def token_counts(tokenized: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Tokens occurring at least ``min_count`` times over all token lists, with their counts."""
    return (
        tokenized.select(F.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= min_count)
    )


def word_vectors(
    tokenized: DataFrame,
    min_count: int = MIN_COUNT,
    vector_size: int = VECTOR_SIZE,
    partitions: int = TRAINING_PARTITIONS,
    seed: int = SEED,
) -> DataFrame:
    """The learned vocabulary: ``(word, occurrences, vector)``; empty when no token is frequent.

    Titles that are NULL carry no tokens and are left out of the fit.
    """
    spark = tokenized.sparkSession
    sentences = tokenized.where(F.col("tokens").isNotNull()).select("tokens")
    counts = token_counts(sentences, min_count)
    words = counts.agg(F.sum("occurrences")).head()[0]
    if words is None:
        return spark.createDataFrame([], _VOCAB_SCHEMA)
    model = Word2Vec(
        vectorSize=vector_size,
        minCount=min_count,
        numPartitions=max(partitions, math.ceil(words / WORDS_PER_PARTITION)),
        maxIter=1,
        windowSize=WINDOW,
        seed=seed,
        inputCol="tokens",
        outputCol="_unused",
    ).fit(sentences)
    vectors = model.getVectors().select(
        "word", vector_to_array(F.col("vector")).alias("vector")
    )
    return counts.join(vectors, "word").select("word", "occurrences", "vector")


def _materialised(vocab: DataFrame) -> DataFrame:
    """The vocabulary written once to the checkpoint folder: the nearest-word search reads it
    several times, and recomputing it would repeat the token count over every title."""
    ensure_checkpoint_dir(vocab.sparkSession)
    return vocab.checkpoint(eager=True)


def title_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Each frequent title token with its occurrence count and learned vector."""
    return word_vectors(with_tokens(tables.product_processed(spark, folder)))


def vocabulary_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """For every vocabulary word, its ten nearest other vocabulary words by cosine."""
    vocab = _materialised(word_vectors(with_tokens(tables.product_processed(spark, folder))))
    return nearest_neighbours(vocab, vocab, NEIGHBOURS)


def synonyms_of(
    products: DataFrame, query_words: DataFrame | None = None, k: int = NEIGHBOURS
) -> DataFrame:
    """``(query_word, count_total, size_vocabulary, synonyms)`` for each row of ``query_words``
    (a one-column table of words, the three most frequent ones if left out); an unknown word
    gets an empty list."""
    tokenized = with_tokens(products)
    vocab = _materialised(word_vectors(tokenized))
    if query_words is None:
        query_words = frequent_words(vocab)
    queries = vocab.join(
        query_words.select(F.col("query_word").alias("word")).distinct(), "word", "left_semi"
    )
    near = nearest_neighbours(queries, vocab, k)
    lists = near.groupBy("word").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "neighbor", "similarity"))),
            lambda s: F.struct(s["neighbor"].alias("word"), s["similarity"].alias("similarity")),
        ).alias("synonyms")
    )
    count_total = products.agg(F.count(F.lit(1))).scalar()
    size_vocabulary = vocab.agg(F.count(F.lit(1))).scalar()
    empty = F.array().cast("array<struct<word:string,similarity:double>>")
    return (
        query_words.join(lists, query_words["query_word"] == lists["word"], "left")
        .select(
            "query_word",
            count_total.alias("count_total"),
            size_vocabulary.alias("size_vocabulary"),
            F.coalesce(F.col("synonyms"), empty).alias("synonyms"),
        )
    )


def frequent_words(vocabulary: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of ``vocabulary`` (ties by word), as ``query_word`` rows."""
    return (
        vocabulary.orderBy(F.desc("occurrences"), F.asc("word"))
        .limit(n)
        .select(F.col("word").alias("query_word"))
    )


def title_synonyms(
    spark: SparkSession, folder: str, words: Sequence[str] | None = None
) -> DataFrame:
    """Word vectors from titles and the ten nearest words of three query words, saved as
    ``task_5``. Without ``words``, the three most frequent vocabulary words are asked."""
    products = tables.product_processed(spark, folder)
    query = None
    if words is not None:
        query = spark.createDataFrame([(w,) for w in words], "query_word string")
    return save_task(spark, synonyms_of(products, query), folder, "task_5")


# ---------------------------------------------------------------- categories


def category_index_of(products: DataFrame, col: str = "category") -> DataFrame:
    """``(category, categoryIndex, rows, share)``: index 0 is the most frequent category, ties by
    name. The ranking runs over one row per distinct category (the same label list a
    ``StringIndexer`` keeps on the driver), so ordering it in one task is cheap."""
    counts = (
        products.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("category"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = Window.orderBy(F.desc("rows"), F.asc("category"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select(
        "category",
        (F.row_number().over(order) - 1).cast("int").alias("categoryIndex"),
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ordered index of product categories with row counts and shares."""
    return category_index_of(tables.product_processed(spark, folder))


def category_components(products: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """The rows of ``category_index_of`` with ``components``, the category's values in the ``k``
    leading principal components of the one-hot vectors. Fewer than ``k`` categories is an error."""
    index = category_index_of(products)
    # Different numbers of rows are few: their sum can't exceed that of all rows.
    counts = [tuple(row) for row in index.groupBy("rows").count().collect()]
    tie = F.row_number().over(Window.partitionBy("rows").orderBy("category")) - 1
    values = one_hot_components(counts, k, F.col("rows"), F.col("_tie"))
    return index.withColumn("_tie", tie).withColumn("components", F.array(*values)).drop("_tie")


def encode_categories(products: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """Rows with ``categoryIndex``, a full-width ``categoryOneHot`` vector and its ``k``-component
    ``categoryPCA`` projection (not centred). Fewer than ``k`` categories is an error."""
    rows = products.where(F.col("category").isNotNull())
    components = category_components(rows, k).select("category", array_to_vector("components").alias("categoryPCA"))
    indexer = StringIndexer(
        inputCol="category", outputCol="categoryIndex", stringOrderType="frequencyDesc"
    ).fit(rows)
    indexed = indexer.transform(skew_join(rows, components, "category"))
    encoder = OneHotEncoder(inputCols=["categoryIndex"], outputCols=["categoryOneHot"], dropLast=False)
    return encoder.fit(indexed).transform(indexed)


def category_pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Per product row: its category index and one-hot vector projected on 15 components."""
    products = tables.product_processed(spark, folder).select("asin", "category").where("category is not null")
    components = category_components(products).select("category", "categoryIndex", F.col("components").alias("categoryPCA"))
    return skew_join(products, components, "category").select("asin", "category", "categoryIndex", "categoryPCA")


def category_encoding_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean one-hot vector and mean 15-component projection, saved as ``task_6``."""
    # Fitting and summarising take several passes over this one column.
    products = tables.product_processed(spark, folder).select("category").persist()
    try:
        return save_task(spark, encoding_summary(products), folder, "task_6")
    finally:
        products.unpersist()


def encoding_summary(products: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """``count_total`` and the mean encodings of the rows of ``products`` with a category."""
    means = [F.sum(F.col("share") * F.col("components")[n]) for n in range(k)]
    shares = F.sort_array(F.collect_list(F.struct("categoryIndex", "share")))
    return category_components(products, k).agg(
        shares["share"].alias("meanVector_categoryOneHot"), F.array(*means).alias("meanVector_categoryPCA")
    ).select(
        products.agg(F.count(F.lit(1))).scalar().alias("count_total"), "meanVector_categoryOneHot", "meanVector_categoryPCA"
    )


# Reference SQL (DuckDB) stating what the token and index jobs return, used by the tests.
TITLE_TOKENS_SQL = """
SELECT asin, title, regexp_split_to_array(lower(title), '[ \\t\\n\\x0B\\f\\r]+') AS tokens
FROM product_processed
"""

CATEGORY_INDEX_SQL = """
WITH c AS (SELECT category, count(*) AS rows FROM product_processed
           WHERE category IS NOT NULL GROUP BY category)
SELECT category,
  CAST(row_number() OVER (ORDER BY rows DESC, category) - 1 AS INTEGER) AS categoryIndex,
  rows, rows / sum(rows) OVER () AS share
FROM c
"""
