"""Products that a reviewer has not reviewed yet and would probably rate high."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.text import clean_double
from shelfscope.operators.joins import distinct_keys
from shelfscope.operators.ordering import with_total_before
from shelfscope.sources import tables
from shelfscope.sources.sinks import ensure_checkpoint_dir, output_path, write_json, write_table

#: So many ratings count as much as what is known of all others together.
PRIOR = 5.0
#: Reviewers whose best products one task keeps in memory at a time.
REVIEWERS_PER_TASK = 500_000


@dataclass
class RatingModel:
    """A rating is the mean, plus what the product and the reviewer add to it, plus what the product of
    their factors explains, each part with its weight.

    ``reviewers`` has reviewer, reviewer_adds and factors; ``products`` has product, product_adds and
    factors.
    """

    mean: float
    reviewers: DataFrame
    products: DataFrame
    weights: tuple[float, ...] = (1.0, 1.0, 1.0)


PARTS = ["product_adds", "reviewer_adds", "explained"]


def _offsets(ratings: DataFrame, key: str) -> DataFrame:
    """How far the ratings (column ``left``) of each ``key`` lie from 0, drawn towards 0 if they are few."""
    return ratings.groupBy(key).agg((F.sum("left") / (F.count(F.lit(1)) + F.lit(PRIOR))).alias(f"{key}_adds"))


def fit_ratings(ratings: DataFrame, folder: str, rank: int = 8, seed: int = 42) -> RatingModel:
    """Learn from ``ratings`` (reviewer and product as whole numbers, rating; a written table)."""
    ensure_checkpoint_dir(ratings.sparkSession)
    mean = ratings.agg(F.avg("rating")).head()[0] or 0.0
    rows = ratings.withColumn("left", F.col("rating") - mean)
    by_product = write_table(_offsets(rows, "product"), f"{folder}/by-product")
    rows = rows.join(by_product, "product").withColumn("left", F.col("left") - F.col("product_adds"))
    by_reviewer = write_table(_offsets(rows, "reviewer"), f"{folder}/by-reviewer")
    rest = write_table(
        rows.join(by_reviewer, "reviewer").select("reviewer", "product", (F.col("left") - F.col("reviewer_adds")).alias("rest")),
        f"{folder}/rest",
    )
    found = ALS(
        rank=rank, maxIter=8, regParam=0.3, userCol="reviewer", itemCol="product", ratingCol="rest", seed=seed, checkpointInterval=4
    ).fit(rest)
    factors = lambda table, key: table.withColumnsRenamed({"id": key, "features": "factors"})
    return RatingModel(
        mean,
        write_table(by_reviewer.join(factors(found.userFactors, "reviewer"), "reviewer"), f"{folder}/reviewers"),
        write_table(by_product.join(factors(found.itemFactors, "product"), "product"), f"{folder}/products"),
    )


def _with_parts(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Adds ``PARTS`` to ``pairs`` (reviewer, product). Those that the model doesn't know add nothing."""
    explained = F.aggregate(F.zip_with("factors", "others", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return (
        pairs.join(model.reviewers, "reviewer", "left")
        .join(model.products.withColumnRenamed("factors", "others"), "product", "left")
        .withColumn("explained", explained)
        .drop("factors", "others")
        .fillna(0.0, PARTS)
    )


def predict_ratings(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Adds prediction to ``pairs`` (reviewer, product)."""
    guess = sum((F.col(part) * weight for part, weight in zip(PARTS, model.weights)), F.lit(model.mean))
    return _with_parts(model, pairs).withColumn("prediction", guess).drop(*PARTS)


def weigh_parts(model: RatingModel, ratings: DataFrame) -> tuple[float, ...]:
    """How much each part of ``model`` says about ``ratings`` that it wasn't fitted to: weights from 0
    (nothing) to 1 with the least squared error."""
    left = F.col("rating") - model.mean
    sums = [F.sum(F.col(a) * (left if b == "left" else F.col(b))) for a in PARTS for b in [*PARTS, "left"]]
    table = np.array([x or 0.0 for x in _with_parts(model, ratings).agg(*sums).head()]).reshape(3, 4)
    used, weights = [0, 1, 2], np.zeros(3)
    while used:
        square = table[np.ix_(used, used)]
        found = np.linalg.solve(square + np.eye(len(used)) * (1e-9 + 0.01 * square.trace()), table[used, 3])
        if found.min() >= 0:
            weights[used] = np.minimum(found, 1)
            break
        used.pop(int(found.argmin()))
    return tuple(weights.tolist())


def rating_vectors(model: RatingModel) -> tuple[DataFrame, DataFrame]:
    """Vectors of reviewers (reviewer, vector) and products (product, vector) whose inner product is
    the predicted rating."""
    product, reviewer, explained = model.weights
    first = lambda *values: F.array(*values).cast("array<float>")
    scaled = F.transform("factors", lambda x: (x * explained).cast("float"))
    own = F.concat(first(F.lit(model.mean) + reviewer * F.col("reviewer_adds"), F.lit(1)), scaled)
    other = F.concat(first(F.lit(1), product * F.col("product_adds")), F.col("factors"))
    return model.reviewers.select("reviewer", own.alias("vector")), model.products.select("product", other.alias("vector"))


def _best_of_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest of each row of ``scores`` in order, and their ``ids``. Equal ones are ordered
    by id; where a row has fewer, the rest is -inf."""
    least = np.partition(scores, -k, axis=1)[:, -k]
    i, j = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[i, j], -scores[i, j], i))
    i, j = i[order], j[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    i, j, place = (x[place < k] for x in (i, j, place))
    best, found = np.full((len(scores), k), -np.inf), np.zeros((len(scores), k), np.int64)
    best[i, place], found[i, place] = scores[i, j], ids[i, j]
    return best, found


class _Search:
    """The ``k`` best products of some reviewers, while products come in by blocks."""

    def __init__(self, reviewers: np.ndarray, vectors: np.ndarray, known: np.ndarray, k: int, block: int):
        order = np.argsort(reviewers)
        self.reviewers, self.vectors, self.block = reviewers[order], vectors[order], block
        self.best = np.full((len(order), k), -np.inf)
        self.products = np.zeros((len(order), k), np.int64)
        known = known[np.isin(known[:, 0], reviewers)]
        known = known[np.argsort(known[:, 1], kind="stable")]
        self.known_rows, self.known_products = np.searchsorted(self.reviewers, known[:, 0]), known[:, 1]

    def offer(self, products: np.ndarray, vectors: np.ndarray) -> None:
        """Score ``products`` for those reviewers for whom one of them could be among the best."""
        most, least, middle = vectors.max(0), vectors.min(0), vectors.mean(0)
        varies = most > least
        radius = np.sqrt(((vectors - middle)[:, varies] ** 2).sum(1).max())
        bound = np.minimum(
            np.maximum(self.vectors, 0) @ most + np.minimum(self.vectors, 0) @ least,
            self.vectors @ middle + radius * np.sqrt((self.vectors[:, varies] ** 2).sum(1)),
        )
        open_rows = np.flatnonzero(bound + 1e-9 * (1 + np.abs(bound)) >= self.best[:, -1])
        begins, ends = (np.searchsorted(self.known_products, products, side) for side in ("left", "right"))
        columns = np.repeat(np.arange(len(products)), ends - begins)
        rows = self.known_rows[np.repeat(begins - np.cumsum(ends - begins) + (ends - begins), ends - begins) + np.arange(len(columns))]
        for begin in range(0, len(open_rows), self.block):
            some = open_rows[begin : begin + self.block]
            scores = self.vectors[some] @ vectors.T
            at = np.minimum(np.searchsorted(some, rows), len(some) - 1)
            here = some[at] == rows
            scores[at[here], columns[here]] = -np.inf
            better = scores.max(1) >= self.best[some, -1]
            some, scores = some[better], scores[better]
            if len(some):
                ids = np.concatenate([self.products[some], np.broadcast_to(products, scores.shape)], 1)
                self.best[some], self.products[some] = _best_of_rows(np.concatenate([self.best[some], scores], 1), ids, self.best.shape[1])

    def found(self) -> Iterator[pd.DataFrame]:
        for begin in range(0, len(self.reviewers), 10_000):
            i, place = np.nonzero(self.best[begin : begin + 10_000] > -np.inf)
            i += begin
            yield pd.DataFrame(
                {"reviewer": self.reviewers[i], "rank": place + 1, "product": self.products[i, place], "prediction": self.best[i, place]}
            )


def _in_blocks(products: DataFrame, reviewers: DataFrame, block: int) -> DataFrame:
    """``products`` in rows of up to ``block``: promise, ids and values. Those that suit many come first.

    ``promise`` is about the highest score that a product gets from any of ``reviewers``, judged by the
    mean and the spread of their vectors. It only decides the order in which products are tried.
    """
    long = reviewers.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
    spread = sorted(map(tuple, long.agg(F.avg("x"), F.var_pop("x")).collect()))  # a row for each component
    numbers = lambda n: F.array(*[F.lit(float(row[n])) for row in spread])
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    usual = total(F.zip_with("vector", numbers(1), lambda v, m: v * m))
    above = F.sqrt(total(F.zip_with("vector", numbers(2), lambda v, s: v * v * s)))

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for begin in range(0, len(part), block):
                rows = part[begin : begin + block]
                values = np.stack(rows["vector"].to_numpy()).astype(np.float32)
                yield pd.DataFrame(
                    {"promise": [rows["promise"].max()], "ids": [rows["product"].to_numpy().tobytes()], "values": [values.tobytes()]}
                )

    ranged = products.withColumn("promise", usual + 3 * above).repartitionByRange(F.desc("promise"), "product")
    return ranged.sortWithinPartitions(F.desc("promise"), "product").mapInPandas(pack, "promise double, ids binary, values binary")


def best_products(reviewers: DataFrame, products: DataFrame, known: DataFrame, k: int = 10, block: int = 2000) -> DataFrame:
    """For each of ``reviewers`` (reviewer, vector), the ``k`` of ``products`` (product, vector) with
    the highest inner products, without the pairs in ``known`` (reviewer, product). Gives reviewer,
    rank, product and prediction. Of equal ones the product with the smaller number comes first.

    Each task has a share of the reviewers and is sent all products in blocks of ``block``, the most
    promising first. A block is scored only for reviewers for whom it could hold a better product than
    those found. So products are copied once for each task, not for each block of reviewers.
    """
    rows = reviewers.count()
    if not rows:
        return reviewers.select("reviewer", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("product"), F.lit(0.0).alias("prediction"))
    cores = reviewers.sparkSession.sparkContext.defaultParallelism
    tasks = max(-(-rows // REVIEWERS_PER_TASK), min(cores, -(-rows // block)))
    task = F.pmod(F.xxhash64("reviewer"), F.lit(tasks)).cast("int").alias("task")
    every = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task")
    met = (
        reviewers.select(task, F.lit(0).alias("kind"), "reviewer", "vector")
        .unionByName(known.select(task, F.lit(1).alias("kind"), "reviewer", "product"), allowMissingColumns=True)
        .unionByName(_in_blocks(products, reviewers, block).select(every, F.lit(2).alias("kind"), "promise", "ids", "values"), allowMissingColumns=True)
    )

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        who, vectors, known_pairs, found = [], [], [np.zeros((0, 2), np.int64)], None
        for part in parts:
            own, pairs, blocks = (part[part["kind"] == kind] for kind in range(3))
            if len(own):
                who.append(own["reviewer"].to_numpy(np.int64))
                vectors.append(np.stack(own["vector"].to_numpy()).astype(float))
            if len(pairs):
                known_pairs.append(pairs[["reviewer", "product"]].to_numpy(np.int64))
            if len(blocks) and who:
                found = found or _Search(*map(np.concatenate, (who, vectors, known_pairs)), k, block)
                for ids, values in zip(blocks["ids"], blocks["values"]):
                    ids = np.frombuffer(ids, np.int64)
                    found.offer(ids, np.frombuffer(values, np.float32).reshape(len(ids), -1).astype(float))
        if found:
            yield from found.found()

    dealt = met.repartitionById(tasks, F.col("task")).sortWithinPartitions("kind", F.desc("promise"))
    return dealt.mapInPandas(search, "reviewer long, rank int, product long, prediction double")


def _numbered(keys: DataFrame, key: str, number: str, folder: str) -> DataFrame:
    """A whole number for each of the distinct ``keys``, as the factorisation needs them."""
    return write_table(with_total_before(keys, [key], F.lit(1), number, f"{folder}-ranged"), folder)


def tried_model(ratings: DataFrame, folder: str) -> RatingModel:
    """A model of all ``ratings`` (reviewer, product, rating), its parts weighed on ratings kept back.

    A fifth of the ratings is kept back from a first model. Half of them weigh its parts; its error
    on the other half, beside that of the mean rating, is written to ``folder``/report.
    """
    fold = F.pmod(F.xxhash64("reviewer", "product", F.lit(42)), F.lit(10))
    fitted = write_table(ratings.where(fold > 1), f"{folder}/fitted")
    weights = (1.0, 1.0, 1.0)
    if not fitted.isEmpty():
        trial = fit_ratings(fitted, f"{folder}/trial")
        trial.weights = weights = weigh_parts(trial, ratings.where(fold == 0))
        error = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - guess, 2)))
        report = predict_ratings(trial, ratings.where(fold == 1)).agg(
            error(F.col("prediction")).alias("rmse"), error(F.lit(trial.mean)).alias("rmse_of_mean"), F.count(F.lit(1)).alias("ratings")
        )
        write_json(report, f"{folder}/report")
    model = fit_ratings(ratings, f"{folder}/model")
    model.weights = weights
    return model


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every reviewer with a rating, of those in the catalogue that somebody has
    rated and that they have not reviewed. The error on ratings kept back is written as a report."""
    run = f"{output_path(spark, 'product_recommendations', folder)}/{uuid.uuid4().hex}"
    reviews = tables.reviews(spark, folder).where("reviewerID is not null and asin is not null")
    pairs = write_table(
        reviews.groupBy("reviewerID", "asin").agg(F.avg(clean_double(F.col("overall"))).alias("rating")), f"{run}/pairs"
    )
    reviewers = _numbered(distinct_keys(pairs, "reviewerID"), "reviewerID", "reviewer", f"{run}/reviewers")
    products = _numbered(distinct_keys(pairs, "asin"), "asin", "product", f"{run}/products")
    numbered = write_table(pairs.join(reviewers, "reviewerID").join(products, "asin").select("reviewer", "product", "rating"), f"{run}/numbered")
    ratings = numbered.where("rating is not null")
    if ratings.isEmpty():
        none = F.lit(None)
        return reviewers.limit(0).select("reviewerID", none.cast("int").alias("rank"), none.cast("string").alias("asin"), none.cast("double").alias("predicted_rating"))

    own, others = rating_vectors(tried_model(write_table(ratings, f"{run}/ratings"), run))
    catalogue = distinct_keys(tables.products(spark, folder), "asin").join(products, "asin").select("product")
    candidates = write_table(others.join(catalogue, "product"), f"{run}/candidates")
    best = best_products(own, candidates, numbered)
    return best.join(reviewers, "reviewer").join(products, "product").select(
        "reviewerID", F.col("rank").cast("int"), "asin", F.col("prediction").alias("predicted_rating")
    )
