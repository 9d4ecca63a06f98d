"""Star ratings learned from the texts of reviews."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfscope.sources import tables
from shelfscope.sources.sinks import output_path, write_json

SEED = 42
FEATURES = 1 << 18
BATCH_BYTES = 1 << 22


def in_fit_part(text: Column, share: float = 0.75, seed: int = SEED) -> Column:
    """Whether a text belongs to the part that models learn from. Equal texts always do alike."""
    parts = 1_000_000
    return F.pmod(F.xxhash64(text, F.lit(seed)), F.lit(parts)) < round(share * parts)


def _hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """MurmurHash3 (32 bits, seed 42) of slices of ``data``, which has three bytes or more after the last."""
    u = np.uint32
    fours = np.ndarray(len(data) - 3, "<u4", data, strides=1)  # the four bytes from each place on

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << u(bits)) | (x >> u(32 - bits))

    def mixed(x: np.ndarray) -> np.ndarray:
        return turned(x * u(0xCC9E2D51), 15) * u(0x1B873593)

    hashes = np.full(len(starts), 42, u)
    done, left = 0, np.flatnonzero(lengths >= 4)
    while len(left):
        hashes[left] = turned(hashes[left] ^ mixed(fours[starts[left] + done]), 13) * u(5) + u(0xE6546B64)
        done += 4
        left = left[lengths[left] >= done + 4]
    rest = lengths % 4
    hashes ^= mixed(fours[starts + lengths - rest] & np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], u)[rest])
    hashes ^= lengths.astype(u)
    hashes = (hashes ^ (hashes >> u(16))) * u(0x85EBCA6B)
    hashes = (hashes ^ (hashes >> u(13))) * u(0xC2B2AE35)
    return hashes ^ (hashes >> u(16))


def _word_numbers(texts: pa.Array) -> pa.Array:
    """For each text the numbers, below FEATURES, of its words and pairs of words, ascending."""
    if len(texts) > 1 and texts.nbytes > BATCH_BYTES:
        half = len(texts) // 2
        return pa.concat_arrays([_word_numbers(texts[:half]), _word_numbers(texts[half:])])
    spaced = pc.utf8_trim(pc.replace_substring_regex(texts, r"[^\p{L}\p{N}']+", " "), " ").cast(pa.large_string())
    edges = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer((spaced.buffers()[2] or b"")[edges[0] : edges[-1]], np.uint8)
    edges = edges - edges[0]
    # One space lies between two words of a text and none between texts, so a pair is a slice too.
    spaces, filled = np.flatnonzero(data == ord(" ")), edges[1:] > edges[:-1]
    starts = np.sort(np.concatenate([edges[:-1][filled], spaces + 1]))
    ends = np.sort(np.concatenate([edges[1:][filled], spaces]))
    text = np.searchsorted(edges[1:], starts, "right")
    paired = np.flatnonzero(text[1:] == text[:-1])
    starts, ends, text = (np.concatenate(x) for x in ((starts, starts[paired]), (ends, ends[paired + 1]), (text, text[paired])))
    numbers = np.sort(text * FEATURES + _hashes(np.append(data, np.zeros(4, np.uint8)), starts, ends - starts) % FEATURES)
    numbers = numbers[np.diff(numbers, prepend=-1) > 0]
    bounds = np.searchsorted(numbers, np.arange(len(texts) + 1) * FEATURES)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers % FEATURES, pa.int32()))


def with_features(reviews: DataFrame, path: str) -> DataFrame:
    """Writes ``reviews`` (reviewText, never NULL) to ``path`` with features: which words and pairs of words the
    text has, by hash as in HashingTF. All texts have the same length as vectors. Returns the written table."""
    numbers = F.arrow_udf(_word_numbers, "array<int>")(F.lower("reviewText"))
    count = F.size("_numbers")
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),  # sparse
        F.lit(FEATURES).alias("size"),
        F.col("_numbers").alias("indices"),
        F.array_repeat(1 / F.sqrt(F.greatest(count, F.lit(1))), count).alias("values"),
    )
    # However few files the reviews came in, all cores take part here and in later passes over the table.
    spread = reviews.hint("rebalance").withColumn("_numbers", numbers)
    spread.select(*reviews.columns, vector.alias("features")).write.mode("overwrite").parquet(path)
    return reviews.sparkSession.read.schema(StructType([*reviews.schema, StructField("features", VectorUDT())])).parquet(path)


def fit_text_ratings(rated: DataFrame) -> LinearRegressionModel:
    """A linear model of overall from the features in ``rated``."""
    model = LinearRegression(labelCol="overall", solver="l-bfgs", regParam=0.02, standardization=False, maxIter=30)
    return model.fit(rated.select("overall", "features"))


def rate_texts(reviews: DataFrame) -> DataFrame:
    """Adds part and prediction to the rows of ``reviews`` (reviewText, overall) with a text.

    part is ``unrated`` where overall is NULL. All rows with one text are in the same part, ``fit`` or
    ``held_out``. The model learns from ``fit`` alone. Predictions stay between the lowest and the
    highest rating there. Without ratings to learn from they are NULL.
    """
    texts = reviews.where("reviewText is not null")
    part = F.when(F.col("overall").isNull(), "unrated").when(in_fit_part(F.col("reviewText")), "fit").otherwise("held_out")
    # Learning, the report and the result all read the features, which are made once.
    parts = with_features(texts.withColumn("part", part), f"{output_path(reviews.sparkSession, 'text_features')}/{uuid.uuid4().hex}")
    columns = [*reviews.columns, "part"]
    rated = parts.where("part = 'fit' and not isnan(overall)")
    lowest, highest = rated.agg(F.min("overall"), F.max("overall")).head()
    if lowest is None:
        return parts.select(*columns, F.lit(None).cast("double").alias("prediction"))
    if lowest == highest:
        return parts.select(*columns, F.lit(lowest).alias("prediction"))
    scored = fit_text_ratings(rated).transform(parts)
    return scored.select(*columns, F.least(F.lit(highest), F.greatest(F.lit(lowest), "prediction")).alias("prediction"))


def held_out_error(scored: DataFrame) -> DataFrame:
    """The error over held-out rows, beside that of guessing the mean rating of the others."""
    held = (F.col("part") == "held_out") & ~F.isnan("overall")
    mean = scored.where("part = 'fit' and not isnan(overall)").agg(F.avg("overall")).head()[0]
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("overall") - guess, 2)))
    return scored.where(held).agg(
        error(F.col("prediction")).alias("rmse"), error(F.lit(mean).cast("double")).alias("rmse_of_mean"), F.count(F.lit(1)).alias("rows")
    )


def text_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every review with a text, and the rating that its text alone suggests."""
    reviews = tables.reviews(spark, folder).select("reviewerID", "asin", "reviewText", "overall")
    scored = rate_texts(reviews)
    write_json(held_out_error(scored), f"{output_path(spark, 'text_rating_model', folder)}/{uuid.uuid4().hex}/report")
    return scored
