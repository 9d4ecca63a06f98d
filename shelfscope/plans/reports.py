"""The eight catalogue tasks run together, each result saved under its task name.

Tasks 1 to 4 summarise product ratings, categories and sales ranks, also-viewed prices and
imputed prices and titles; task 5 learns title word vectors and synonyms; task 6 encodes
categories; tasks 7 and 8 fit and select rating trees. Each task writes its one-row (task 5:
three-row) result as JSON with null fields kept, under ``task_<n>`` in one folder per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans.catalogue import (
    also_viewed_summary,
    category_rank_summary,
    imputation_summary,
    product_rating_summary,
)
from shelfscope.plans.features import category_encoding_summary, title_synonyms
from shelfscope.plans.regression import rating_tree_rmse, rating_tree_selection
from shelfscope.sources.sinks import output_path

TASKS = (
    ("task_1", product_rating_summary),
    ("task_2", category_rank_summary),
    ("task_3", also_viewed_summary),
    ("task_4", imputation_summary),
    ("task_5", title_synonyms),
    ("task_6", category_encoding_summary),
    ("task_7", rating_tree_rmse),
    ("task_8", rating_tree_selection),
)


def catalog_task_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the eight tasks over the tables in ``folder``; one row per task with where its result
    was saved and the result rows as JSON text (null fields kept)."""
    out = output_path(spark, "catalog_task_reports", folder)
    rows = []
    for name, task in TASKS:
        result = task(spark, folder)
        as_json = result.select(
            F.to_json(F.struct(*result.columns), {"ignoreNullFields": "false"}).alias("j")
        )
        rows.append((name, f"{out}/{name}", [r["j"] for r in as_json.collect()]))
    return spark.createDataFrame(rows, "task string, path string, results array<string>")
