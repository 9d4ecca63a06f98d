"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language has a model of characters given those before them. The n-grams of all languages
lie in one sorted array of codes for each order, with a column of log probabilities for each
language, so a text is scored by a binary search for each character. The language under which the
text takes the fewest bits a character wins; a text that takes many more than texts of that
language do is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.sampling import piece

UNKNOWN = "und"
#: Bits of a character's code, so that four fit in 64. Code 0 is everything but letters, each letter
#: of the training texts has its own, and all other letters share the last one.
BITS = 16
BATCH_CHARS = 1 << 20


@dataclass
class LanguageModel:
    """``codes[n]``: the sorted n-grams of order n + 1. ``logs[n]``: their log probability in each
    language. ``falls[n]``: the log weight that each language gives to shorter contexts after
    such an n-gram."""

    languages: list[str]
    letters: np.ndarray
    codes: list[np.ndarray]
    logs: list[np.ndarray]
    falls: list[np.ndarray]
    usual: np.ndarray
    spread: np.ndarray
    reject: float


def _points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of lower-cased ``texts``, each after one space, and where each begins."""
    joined = [" " + text.lower() for text in texts]
    ends = np.cumsum([len(text) for text in joined])
    points = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.concatenate([[0], ends])


def _symbols(points: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Codes of characters, runs of other characters than letters being one 0."""
    return letters[points]


def _grams(symbols: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """At each position, the code of the n-gram of ``order`` symbols that ends there. What comes before
    a text is none of its letters, whatever text is there."""
    grams = symbols.astype(np.uint64)
    for back in range(1, order):
        before = np.zeros(len(symbols), np.uint64)
        before[back:] = symbols[:-back]
        for place in range(back):
            first = starts[:-1] + place
            before[first[first < starts[1:]]] = 0
        grams |= before << (BITS * back)
    return grams


def _letter_codes(points: np.ndarray) -> np.ndarray:
    """A code for each code point there is. The most frequent letters of ``points`` come first."""
    table = np.array([chr(p).isalpha() for p in range(sys.maxunicode + 1)], np.uint16)
    used, counts = np.unique(points, return_counts=True)
    known = table[used] > 0
    own = used[known][np.argsort(-counts[known], kind="stable")][: (1 << BITS) - 2]
    table[table > 0] = len(own) + 1
    table[own] = np.arange(1, len(own) + 1)
    return table


def _collapsed(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols without repeated zeros, and where the texts begin among them."""
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    keep[starts[:-1]] = True
    return symbols[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def _kneser_ney(grams: list[np.ndarray], symbols: int, discount: float = 0.75) -> tuple[list, list, list]:
    """Interpolated probabilities from the n-grams of one language, of so many ``symbols``, at each order.

    The highest order counts occurrences; lower ones count the distinct symbols before. Gives the
    codes, their probabilities and the weights that their followers give to shorter contexts.
    """
    codes, counts = np.unique(grams[-1], return_counts=True)
    levels = [(codes, counts)]
    for order in range(len(grams) - 1, 0, -1):
        shorter = codes & ((1 << (BITS * order)) - 1)
        codes, counts = np.unique(shorter, return_counts=True)
        levels.append((codes, counts))
    levels.reverse()
    probabilities, falls = [], []
    below = None
    for n, (codes, counts) in enumerate(levels):
        contexts, place = np.unique(codes >> BITS, return_inverse=True)
        total = np.bincount(place, counts)
        kinds = np.bincount(place)
        weight = discount * kinds / total
        if n == 0:
            lower = np.full(len(codes), 1 / symbols)
        else:
            lower = below[np.searchsorted(levels[n - 1][0], codes & ((1 << (BITS * n)) - 1))]
        below = (counts - discount) / total[place] + weight[place] * lower
        probabilities.append(below)
        falls.append((contexts, weight))
    return [codes for codes, _ in levels], probabilities, falls


def fit_language_model(texts: list[str], langs: list[str], order: int = 4) -> LanguageModel:
    """A model of the languages in ``langs``, from one text for each. One text in five is kept
    back to learn how well texts of a language fit."""
    points, _ = _points(texts)
    letters = _letter_codes(points)
    other = int(letters.max())
    languages = sorted(set(langs))
    held = np.arange(len(texts)) % 5 == 4 if len(texts) >= 50 else np.zeros(len(texts), bool)
    own = []
    for language in languages:
        mine = [t for t, lang, h in zip(texts, langs, held) if lang == language and not h] or [""]
        points, starts = _points(mine)
        symbols, starts = _collapsed(_symbols(points, letters), starts)
        own.append(_kneser_ney([_grams(symbols, starts, n + 1) for n in range(order)], other + 1))

    codes, logs, falls = [], [], []
    for n in range(order):
        seen = [c[n] for c, _, _ in own] + [f[n + 1][0] for _, _, f in own if n + 1 < order]
        union = np.unique(np.concatenate(seen)) if n else np.arange(other + 1, dtype=np.uint64)
        log = np.zeros((len(union), len(own)), np.float32)
        fall = np.zeros((len(union) if n + 1 < order else 0, len(own)), np.float32)
        for k, (c, p, f) in enumerate(own):
            if n == 0:
                lower = np.full(len(union), np.log(1 / (other + 1)) + np.log(f[0][1][0]))
            else:
                shorter = np.searchsorted(codes[n - 1], union & ((1 << (BITS * n)) - 1))
                before = np.searchsorted(codes[n - 1], union >> BITS)
                lower = logs[n - 1][shorter, k] + falls[n - 1][before, k]
            log[:, k] = lower
            log[np.searchsorted(union, c[n]), k] = np.log(p[n])
            if n + 1 < order:
                fall[np.searchsorted(union, f[n + 1][0]), k] = np.log(f[n + 1][1])
        codes.append(union)
        logs.append(log)
        falls.append(fall)
    model = LanguageModel(languages, letters, codes, logs, falls, np.zeros(len(own)), np.ones(len(own)), np.inf)

    kept = [(t, lang) for t, lang, h in zip(texts, langs, held) if h] or list(zip(texts, langs))
    nats, lengths = cross_entropy(model, [t for t, _ in kept])
    right = np.array([languages.index(lang) for _, lang in kept])
    bits = nats[np.arange(len(kept)), right]
    for k in range(len(languages)):
        some = bits[(right == k) & (lengths > 0)]
        if len(some):
            model.usual[k] = np.median(some)
            model.spread[k] = max(0.02, 1.4826 * np.median(np.abs(some - model.usual[k])))
    best = nats.argmin(1)  # labels may be wrong
    strange = (nats.min(1) - model.usual[best]) / model.spread[best] * np.minimum(1, np.sqrt(lengths / 1000))
    model.reject = 3 * max(4.0, float(np.quantile(strange, 0.99)))
    return model


def _log_probabilities(model: LanguageModel, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each symbol, its log probability in each language after the symbols before it."""
    top = len(model.codes) - 1
    grams = _grams(symbols, starts, top + 1)
    found = np.empty((len(symbols), len(model.languages)), np.float32)
    left, fallen = np.arange(len(symbols)), None
    for n in range(top, -1, -1):
        codes, here = model.codes[n], grams & ((1 << (BITS * (n + 1))) - 1)
        at = np.minimum(np.searchsorted(codes, here), len(codes) - 1)
        hit = codes[at] == here
        values = model.logs[n][at[hit]]
        found[left[hit]] = values if fallen is None else values + fallen[hit]
        if hit.all():
            break
        left, grams = left[~hit], here[~hit]
        fallen = 0 if fallen is None else fallen[~hit]
        shorter = model.codes[n - 1]
        before = grams >> BITS
        at = np.minimum(np.searchsorted(shorter, before), len(shorter) - 1)
        fallen = fallen + np.where((shorter[at] == before)[:, None], model.falls[n - 1][at], np.float32(0))
    return found


def cross_entropy(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Nats a symbol of each text in each language, and the letters of each text."""
    nats, letters = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), np.int64)
    begin = 0
    while begin < len(texts):  # by a bounded number of characters, and long texts in pieces
        end, size = begin, 0
        while end < len(texts) and (end == begin or size + len(texts[end]) <= BATCH_CHARS):
            size += len(texts[end]) + 1
            end += 1
        if end == begin + 1:
            text = texts[begin]
            pieces = [text[i : i + BATCH_CHARS] for i in range(0, max(1, len(text)), BATCH_CHARS)]
        else:
            pieces = texts[begin:end]
        points, starts = _points(pieces)
        symbols, starts = _collapsed(_symbols(points, model.letters), starts)
        logs = _log_probabilities(model, symbols, starts)
        sums = np.add.reduceat(logs, starts[:-1], axis=0, dtype=np.float64)
        known = np.add.reduceat(symbols != 0, starts[:-1], dtype=np.int64)
        lengths = np.diff(starts)
        if end == begin + 1:
            sums, known, lengths = sums.sum(0, keepdims=True), known.sum(keepdims=True), lengths.sum(keepdims=True)
        nats[begin:end], letters[begin:end] = -sums / lengths[:, None], known
        begin = end
    return nats, letters


def has_letters(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    """The likeliest language of each text, its probability among those known, and whether the
    text is rejected: it has no letters or fits its language worse than any text should."""
    if not texts:
        return pd.DataFrame({"lang_pred": [], "score": [], "rejected": []})
    nats, letters = cross_entropy(model, [text or "" for text in texts])
    best = nats.argmin(1)
    rows = np.arange(len(best))
    # Characters depend on each other; counting one in five as evidence keeps scores honest.
    chances = np.exp(-(nats - nats[rows, best][:, None]) * np.clip(letters, 1, 1000)[:, None] / 5)
    strange = (nats[rows, best] - model.usual[best]) / model.spread[best] * np.minimum(1, np.sqrt(letters / 1000))
    none = np.array([not has_letters(text) for text in texts])
    return pd.DataFrame(
        {
            "lang_pred": np.where(none, UNKNOWN, np.array(model.languages, object)[best]),
            "score": np.where(none, 0.0, 1 / chances.sum(1)),
            "rejected": none | (strange > model.reject),
        }
    )


def language_sample(labelled: DataFrame, texts_each: int = 500, chars: int = 20_000) -> tuple[list[str], list[str]]:
    """Up to ``texts_each`` labelled texts for each language, in an order drawn by text.

    Models are fit on this bounded sample alone. Of a text of more than ``chars`` characters it has
    a piece from anywhere in it; the text is scored whole like every other.
    """
    usable = labelled.where("lang is not null and text is not null")
    draw = F.xxhash64("text")
    chosen = (
        usable.groupBy("lang", F.pmod(draw, F.lit(texts_each)).alias("place"))
        .agg(F.min_by(piece(F.col("text"), chars), draw).alias("text"))
        .orderBy("lang", "place")
        .collect()
    )
    return [r["text"] for r in chosen], [r["lang"] for r in chosen]


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds lang_pred, score and rejected to ``docs`` (text).

    NULL texts and those without letters are ``und`` with score 0 and rejected. Without a model, as
    after training on a table without labels, the others are ``und`` too, but nothing speaks against
    them. Repeated rows are judged alike, and columns of the same names are replaced. Whole texts are
    read.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def guess(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            if model is None:
                rejected = [not has_letters(text) for text in texts]
                yield pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "rejected": rejected})
            else:
                yield identify(model, texts.tolist())

    found = F.col("_guess")
    return docs.drop("lang_pred", "score", "rejected").withColumn("_guess", guess("text")).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score", "rejected")],
        found["lang_pred"].alias("lang_pred"), found["score"].alias("score"), found["rejected"].alias("rejected"),
    )


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``labelled`` (text, lang), or None if it has none."""
    texts, langs = language_sample(labelled)
    return fit_language_model(texts, langs) if texts else None
