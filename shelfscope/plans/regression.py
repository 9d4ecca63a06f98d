"""Rating prediction with regression trees, and depth selection on a held-out split.

Examples carry eight numeric features as an array; they become ML vectors with
``array_to_vector`` and feed Spark ML's ``DecisionTreeRegressor`` (variance impurity, 32 bins).
The hold-out split is a keyed hash of ``seed:example_id``: each row's side depends only on its
key and the seed, not on partitioning or task order, so a recomputed partition after a lost
executor, or a rerun, lands every row on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources import tables
from shelfscope.sources.sinks import save_task

LABEL = "overall"
TREE_SEED = 42
SPLIT_SEED = 42
SPLIT_RATIO = 0.75
DEPTHS = (12, 9, 7, 5)
_HASH_BUCKETS = 10_000


def with_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("featureVector", array_to_vector(F.col("features")))


def fit_tree(train: DataFrame, max_depth: int = 5, seed: int = TREE_SEED) -> DecisionTreeRegressionModel:
    """A regression tree for ``overall`` from the feature vector."""
    return DecisionTreeRegressor(
        featuresCol="featureVector",
        labelCol=LABEL,
        predictionCol="prediction",
        maxDepth=max_depth,
        maxBins=32,
        seed=seed,
    ).fit(with_vector(train))


def predict(model: DecisionTreeRegressionModel, examples: DataFrame) -> DataFrame:
    return model.transform(with_vector(examples)).select("example_id", LABEL, "prediction")


def rmse_of(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of ``prediction`` against ``overall``, one row."""
    return predictions.agg(
        F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("rmse")
    )


def rating_tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted rating of every test example from a depth-5 tree fit on the training examples."""
    model = fit_tree(tables.rating_train(spark, folder))
    return predict(model, tables.rating_test(spark, folder))


def rating_tree_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of a depth-5 tree fit on the training examples, saved as ``task_7``."""
    model = fit_tree(tables.rating_train(spark, folder))
    result = rmse_of(predict(model, tables.rating_test(spark, folder))).select(
        F.col("rmse").alias("test_rmse")
    )
    return save_task(spark, result, folder, "task_7")


def split_side(key: Column, seed: int = SPLIT_SEED, ratio: float = SPLIT_RATIO) -> Column:
    """'fit' for a share ``ratio`` of keys, else 'validation', from the first 32 bits of
    ``md5('<seed>:<key>')``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(_HASH_BUCKETS))
    return F.when(bucket < F.lit(int(round(ratio * _HASH_BUCKETS))), F.lit("fit")).otherwise(
        F.lit("validation")
    )


def holdout(examples: DataFrame, seed: int = SPLIT_SEED, ratio: float = SPLIT_RATIO) -> DataFrame:
    return examples.withColumn("side", split_side(F.col("example_id"), seed, ratio))


def rating_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each training example's side of the seeded 75/25 split."""
    return holdout(tables.rating_train(spark, folder)).select("example_id", "side")


def select_depth(
    train: DataFrame,
    test: DataFrame,
    depths: Sequence[int] = DEPTHS,
    seed: int = SPLIT_SEED,
    ratio: float = SPLIT_RATIO,
) -> DataFrame:
    """Fit one tree per depth on the fitting part, keep the lowest validation RMSE (the earlier
    depth on ties), and score that tree, not refit, on ``test``. One row."""
    spark = train.sparkSession
    split = holdout(train, seed, ratio).persist(StorageLevel.MEMORY_AND_DISK)
    fitting = split.where(F.col("side") == "fit")
    validation = split.where(F.col("side") == "validation")
    models = {}
    try:
        for depth in depths:
            models[depth] = fit_tree(fitting, depth)
        # Every tree scores the validation part in one pass: each adds its prediction column.
        scored = with_vector(validation)
        for depth in depths:
            scored = (
                models[depth]
                .transform(scored)
                .withColumnRenamed("prediction", f"_pred_{depth}")
            )
        errors = scored.agg(
            *[
                F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col(f"_pred_{d}"), 2))).alias(str(d))
                for d in depths
            ]
        ).first()
        scores = {d: errors[str(d)] for d in depths}
    finally:
        split.unpersist()
    chosen = None
    for depth in depths:
        if scores[depth] is not None and (chosen is None or scores[depth] < scores[chosen]):
            chosen = depth
    test_rmse = rmse_of(predict(models[chosen], test)).first()["rmse"]
    fields = [("test_rmse", test_rmse)] + [
        (f"valid_rmse_depth_{d}", scores[d]) for d in sorted(depths)
    ]
    schema = ", ".join(f"{name} double" for name, _ in fields) + ", chosen_depth int"
    return spark.createDataFrame([tuple(v for _, v in fields) + (chosen,)], schema)


def rating_tree_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Depth chosen among 12, 9, 7 and 5 on a validation split and its test RMSE, saved as
    ``task_8``."""
    result = select_depth(tables.rating_train(spark, folder), tables.rating_test(spark, folder))
    return save_task(spark, result, folder, "task_8")


# Reference SQL (DuckDB) for the seeded split, used by the tests: the same keyed hash.
RATING_HOLDOUT_SPLIT_SQL = f"""
SELECT example_id,
  CASE WHEN CAST(('0x' || substr(md5('{SPLIT_SEED}:' || CAST(example_id AS VARCHAR)), 1, 8))
                 AS BIGINT) % {_HASH_BUCKETS} < {int(round(SPLIT_RATIO * _HASH_BUCKETS))}
       THEN 'fit' ELSE 'validation' END AS side
FROM rating_train
"""
