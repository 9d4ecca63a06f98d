"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters slide over the bytes of the whole document. The document is read in overlapping
chunks; for each chunk only the strongest response of each filter counts, and the mean over
the chunks gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.sampling import piece
from shelfscope.llm.storage import new_folder, stored

#: A filter sees two steps of bytes. Two neighbouring blocks of steps are a chunk.
STEP, BLOCK = 4, 128
BLOCK_BYTES = STEP * BLOCK
WIDTH, FILTERS = 4, 24
BATCH_BYTES = 1 << 20


@dataclass
class QualityModel:
    """``bytes``: a vector for each byte. ``first`` and ``second``: the filters' weights for the
    two steps they see. ``out`` and ``bias`` weigh the pooled responses."""

    bytes: np.ndarray
    first: np.ndarray
    second: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in blocks, each with the step after it, and where each text begins.
    Texts are filled up with zeros; an empty text has one block."""
    counts = np.array([max(1, -(-len(text) // BLOCK_BYTES)) for text in texts])
    starts = np.concatenate([[0], np.cumsum(counts)])
    filled = b"".join(text.ljust(n * BLOCK_BYTES, b"\0") for text, n in zip(texts, counts.tolist()))
    own = np.frombuffer(filled, np.uint8).reshape(-1, BLOCK_BYTES)
    after = np.zeros((len(own), STEP), np.uint8)
    after[:-1] = own[1:, :STEP]
    after[starts[1:] - 1] = 0
    return np.concatenate([own, after], axis=1), starts


def _responses(model: QualityModel, blocks: np.ndarray) -> np.ndarray:
    """What each filter gives at each step of each block."""
    steps = model.bytes[blocks].reshape(len(blocks), BLOCK + 1, STEP * WIDTH)
    found = steps[:, :-1] @ model.first
    found += steps[:, 1:] @ model.second
    found += model.shift
    return found


def _chunks(pooled: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each block, the strongest responses of the chunk that begins there, and whether they
    are the next block's. The last block of a text is a chunk of its own."""
    after = np.concatenate([pooled[1:], pooled[-1:]])
    after[starts[1:] - 1] = -np.inf
    return np.maximum(pooled, after), after > pooled


def _train_step(model: QualityModel, texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """The gradient of the weighted log loss for each array of the model."""
    blocks, starts = _blocks(texts)
    responses = _responses(model, blocks)
    where = responses.argmax(1)
    pooled = np.take_along_axis(responses, where[:, None], 1)[:, 0]
    chunks, later = _chunks(pooled, starts)
    sizes = np.diff(starts)
    active = np.tanh(chunks)
    means = np.add.reduceat(active, starts[:-1], axis=0) / sizes[:, None]
    chance = 1 / (1 + np.exp(-np.clip(means @ model.out + model.bias[0], -30, 30)))
    error = (chance - labels) * weights / weights.sum()

    by_chunk = np.repeat(error / sizes, sizes)[:, None] * model.out * (1 - active**2)
    by_block = np.where(later, 0, by_chunk)
    by_block[1:] += np.where(later, by_chunk, 0)[:-1]
    rows = np.arange(len(blocks))[:, None, None]
    seen = blocks[rows, (where * STEP)[:, :, None] + np.arange(2 * STEP)]
    vectors = model.bytes[seen].reshape(len(blocks), FILTERS, 2 * STEP * WIDTH)
    both = np.einsum("bf,bfv->vf", by_block, vectors)
    filters = np.concatenate([model.first, model.second]).T.reshape(FILTERS, 2 * STEP, WIDTH)
    to_bytes = (by_block[:, :, None, None] * filters).reshape(-1, WIDTH)
    vectors_error = np.stack([np.bincount(seen.ravel(), to_bytes[:, k], 256) for k in range(WIDTH)], axis=1)
    half = STEP * WIDTH
    return [vectors_error, both[:half], both[half:], by_block.sum(0), means.T @ error, np.array([error.sum()])]


def fit_quality_model(
    texts: list[bytes], labels: list[int], weights: list[float], rounds: int = 500, batch: int = 48, seed: int = 7
) -> QualityModel:
    """Train on ``texts`` with labels 0 and 1 for ``rounds`` small batches, by Adam."""
    draw = np.random.default_rng(seed)
    half = STEP * WIDTH
    shapes = [(256, WIDTH), (half, FILTERS), (half, FILTERS), (FILTERS,), (FILTERS,), (1,)]
    scales = [0.5, 0.25, 0.25, 0.0, 0.1, 0.0]
    model = QualityModel(*[(draw.normal(size=n) * s).astype(np.float32) for n, s in zip(shapes, scales)])
    parts = list(vars(model).values())
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    right, worth = np.array(labels, np.float32), np.array(weights, np.float32)
    order: list[int] = []
    for n in range(1, rounds + 1):
        if len(order) < batch:
            order += draw.permutation(len(texts)).tolist()
        some, order = order[:batch], order[batch:]
        rate = 0.01 * (1 - n / (rounds + 1))
        for k, gradient in enumerate(_train_step(model, [texts[i] for i in some], right[some], worth[some])):
            mean[k] += 0.1 * (gradient - mean[k])
            square[k] += 0.01 * (gradient**2 - square[k])
            parts[k] -= rate * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.99**n)) + 1e-8)
    return model


def quality(model: QualityModel, texts: list[str | None]) -> np.ndarray:
    """The probability of label 1 for each text, read whole."""
    data = [(text or "").encode("utf-8", "replace") for text in texts]
    scores, begin = np.zeros(len(data)), 0
    while begin < len(data):
        end, size = begin, 0
        while end < len(data) and (end == begin or size + len(data[end]) <= BATCH_BYTES):
            size += len(data[end]) + BLOCK_BYTES
            end += 1
        blocks, starts = _blocks(data[begin:end])
        step = BATCH_BYTES // BLOCK_BYTES
        pooled = np.concatenate([_responses(model, blocks[i : i + step]).max(1) for i in range(0, len(blocks), step)])
        means = np.add.reduceat(np.tanh(_chunks(pooled, starts)[0]), starts[:-1], axis=0) / np.diff(starts)[:, None]
        scores[begin:end] = 1 / (1 + np.exp(-np.clip(means @ model.out + model.bias[0], -30, 30)))
        begin = end
    return scores


def train_quality_model(docs: DataFrame, labels: DataFrame, each: int = 2000, longest: int = 20_000) -> QualityModel | None:
    """Train on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label).

    The sample has up to ``each`` documents of each label, drawn by doc_id; each stands for its
    share of the labelled documents. Of a text of more than ``longest`` characters it has a piece
    from anywhere in it. Gives None unless both labels occur.
    """
    draw = F.xxhash64("doc_id")
    known = labels.where("label in (0, 1) and doc_id is not null")
    drawn = stored(
        known.groupBy("label", F.pmod(draw, F.lit(each)).alias("place")).agg(
            F.min_by("doc_id", draw).alias("doc_id"), F.count(F.lit(1)).alias("stands_for")
        ),
        new_folder(docs.sparkSession, "quality-sample"),
    )
    texts = docs.where("text is not null").select("doc_id", piece(F.col("text"), longest).alias("text"))
    sample = texts.join(F.broadcast(drawn), "doc_id").orderBy("label", "place", "text").collect()  # 2 * each rows
    if len({r["label"] for r in sample}) < 2:
        return None
    return fit_quality_model([r["text"].encode() for r in sample], [r["label"] for r in sample], [r["stands_for"] for r in sample])


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Adds score, the probability of label 1, to ``docs`` (text).

    NULL texts are scored as empty ones. Without a model every score is 0.5. A column score is
    replaced.
    """

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(np.full(len(texts), 0.5) if model is None else quality(model, texts.tolist()))

    return docs.withColumn("score", score("text"))
