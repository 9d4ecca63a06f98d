"""Rules for the quality of texts: counts with fixed limits, and a verdict learned from labelled rows.

The verdict is that of a logistic regression over hashed runs of words and of characters. Its scores
are calibrated on texts it was not trained on, so that one fixed threshold means the same for every
model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.sampling import piece
from shelfscope.llm.shingles import batches, mixed, word_hashes
from shelfscope.llm.storage import new_folder, stored

SPACE = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: Hashed runs share a table of 2**18 weights. Words count alone and in pairs, characters in fours.
BITS, CHARACTERS = 18, 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class QualityRules:
    """The fixed limits, and the learned weights of runs. ``slope`` and ``bias`` turn the sum of a
    text's mean weights into the log odds of label 1. Weights are whole numbers, so that their sums
    are exact whatever other texts come along."""

    least_words: int = 50
    most_repeated: float = 0.5
    threshold: float = 0.5
    weights: np.ndarray | None = None
    slope: float = 1.0
    bias: float = 0.0


def _runs(texts: list[str], words: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of run, the places of all runs in the table of weights and where each text's
    begin. Runs don't reach from one text into the next."""
    pairs = mixed(words[:-1] * _ODD + words[1:]) if len(words) else words
    inside = np.ones(len(pairs), bool)
    inside[starts[(starts > 0) & (starts < len(words))] - 1] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    found = [(words, starts), (pairs[inside], kept[np.minimum(starts, len(pairs))])]

    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(text) for text in texts])
    edges = np.concatenate([[0], np.cumsum(lengths)])
    hashes = np.zeros(len(points), np.uint64)
    for k in range(CHARACTERS):
        hashes = hashes * _ODD
        hashes[: max(0, len(points) - k)] += points[k:]
    whole = np.ones(len(points), bool)
    for k in range(1, CHARACTERS):
        ends = edges[1:][lengths >= k] - k
        whole[ends] = False
    kept = np.concatenate([[0], np.cumsum(whole)])
    found.append((mixed(hashes[whole]), kept[edges]))
    return [((hashes >> np.uint64(64 - BITS)).astype(np.int32), at) for hashes, at in found]


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` for each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype == float else np.int64)])[starts])


def _log_odds(weights: np.ndarray, runs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return sum(_sums(weights[places], starts) / np.maximum(1, np.diff(starts)) for places, starts in runs)


def _repeated_words(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many words of each text lie in three words in a row that the text has more than once."""
    if len(words) < 3:
        return np.zeros(len(starts) - 1, np.int64)
    owner = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    threes = mixed(mixed(mixed(words[:-2] + owner[:-2]) + words[1:-1]) + words[2:])
    places = np.flatnonzero(owner[:-2] == owner[2:])
    _, which, counts = np.unique(threes[places], return_inverse=True, return_counts=True)
    again = places[counts[which] > 1]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    return _sums(covered, starts)


def measure(rules: QualityRules, texts: list[str]) -> dict[str, np.ndarray]:
    """The columns that ``apply_quality_rules`` adds, for a batch of whole texts."""
    data = [text.encode("utf-8", "surrogatepass") for text in texts]
    words, starts = word_hashes(data)
    joined = np.frombuffer(b"".join(data), np.uint8)
    edges = np.concatenate([[0], np.cumsum([len(x) for x in data])])
    inside = np.ones(256, bool)
    inside[[*SPACE.encode(), *range(0x80, 0xC0)]] = False  # every character has one byte that is neither
    symbol = np.zeros(256, bool)
    symbol[[*SYMBOLS]] = True
    lines = [[line for line in text.split("\n") if line.strip(SPACE)] for text in texts]
    n_words, repeated = np.diff(starts), _repeated_words(words, starts)
    failed = (n_words < rules.least_words) | (repeated > rules.most_repeated * n_words)
    chance = np.ones(len(texts))
    if rules.weights is not None:
        odds = rules.slope * _log_odds(rules.weights, _runs(texts, words, starts)) + rules.bias
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return {
        "n_words": n_words,
        "word_chars": _sums(inside[joined], edges),
        "n_symbols": _sums(symbol[joined], edges),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "chance": chance,
        "kept": ~failed & (chance >= rules.threshold),
    }


def fit_quality_rules(texts: list[str], labels: list[int], weights: list[float], rounds: int = 80) -> QualityRules:
    """Learn from ``texts`` with labels 0 and 1, each standing for so many. One in five is kept back to
    calibrate the scores."""
    words, starts = word_hashes([text.encode("utf-8", "surrogatepass") for text in texts])
    runs = _runs(texts, words, starts)
    label, weight = np.array(labels, float), np.array(weights, float)
    held = np.arange(len(texts)) % 5 == 4
    for k in (0, 1):  # both parts need both labels
        held &= not (label[~held] == k).sum() == 0
    own = np.where(held, 0, weight / np.where(label > 0, weight[label > 0].sum(), weight[label == 0].sum()))
    table, mean, square = np.zeros(1 << BITS), np.zeros(1 << BITS), np.zeros(1 << BITS)
    for n in range(1, rounds + 1):
        error = own * (1 / (1 + np.exp(-np.clip(_log_odds(table, runs), -30, 30))) - label)
        gradient = 1e-7 * table
        for places, at in runs:
            sizes = np.diff(at)
            gradient += np.bincount(places, np.repeat(error / np.maximum(1, sizes), sizes), 1 << BITS)
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        table -= (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-12)
    odds = _log_odds(table, runs)
    tried = held if {0.0, 1.0} <= set(label[held]) else ~held
    slope, bias = _calibrated(odds[tried], label[tried], weight[tried])
    unit = max(float(np.abs(table).max()), 1e-9) / (1 << 30)
    return QualityRules(weights=np.round(table / unit).astype(np.int32), slope=slope * unit, bias=bias)


def _calibrated(odds: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """The line that turns ``odds`` into log odds with the least loss, by Newton's method. Labels
    count as a little unsure, so that it stays finite."""
    sure = [(label == k).sum() for k in (0, 1)]
    aim = np.where(label > 0, (sure[1] + 1) / (sure[1] + 2), 1 / (sure[0] + 2))
    scale = max(float(np.abs(odds).max()), 1e-9)
    columns = np.stack([odds / scale, np.ones(len(odds))], axis=1)
    line, weight = np.zeros(2), weight / weight.sum()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(columns @ line, -30, 30)))
        slope = columns.T @ (weight * (chance - aim)) + 1e-6 * line
        curve = (columns * (weight * chance * (1 - chance))[:, None]).T @ columns + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        line -= step * min(1.0, 2.0 / max(float(np.abs(step).max()), 1e-9))
    return float(line[0] / scale), float(line[1])


def train_quality_rules(docs: DataFrame, labels: DataFrame, each: int = 1500, longest: int = 4000) -> QualityRules:
    """Learn from a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label).

    The sample has up to ``each`` documents of each label, drawn by doc_id, and of a text of more than
    ``longest`` characters a piece from anywhere in it. Unless both labels occur, only the fixed
    limits are left.
    """
    draw = F.xxhash64("doc_id", F.lit("rules"))
    known = labels.where("label in (0, 1) and doc_id is not null")
    drawn = stored(
        known.groupBy("label", F.pmod(draw, F.lit(each)).alias("place")).agg(
            F.min_by("doc_id", draw).alias("doc_id"), F.count(F.lit(1)).alias("stands_for")
        ),
        new_folder(docs.sparkSession, "rules-sample"),
    )
    texts = docs.where("text is not null").select("doc_id", piece(F.col("text"), longest).alias("text"))
    sample = texts.join(F.broadcast(drawn), "doc_id").orderBy("place", "label", "text").collect()  # 2 * each rows
    if len({r["label"] for r in sample}) < 2:
        return QualityRules()
    return fit_quality_rules([r["text"] for r in sample], [r["label"] for r in sample], [r["stands_for"] for r in sample])


def apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Counts and a verdict for each row of ``docs`` (doc_id, text), read whole.

    Words lie between ASCII white space. Gives doc_id, n_words, word_chars (characters in words),
    n_symbols (characters that are one of ``#*$%&|<>``), n_dup_lines (lines with a word that equal an
    earlier one), n_repeat_words (words in runs of three that the text has more than once),
    base_failed (too few words, or too many repeated), chance (of label 1) and kept. Runs are
    compared by hashes of 64 bits. A NULL text counts as empty and fails. Repeated rows are judged
    alike; other columns are ignored.
    """

    def judge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [text or "" for text in part.column("text").to_pylist()]
            for begin, end in batches([*map(str.encode, texts)]):
                found = measure(rules, texts[begin:end])
                ids = part.column("doc_id").slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], ["doc_id", *found])

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, f"doc_id long, {counts}, base_failed boolean, chance double, kept boolean"
    )
