"""Hashes of words and of runs of five words, for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
BATCH_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(count - 1, base, np.uint64), dtype=np.uint64)])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of ``texts``, and where each text's words begin. Words lie between
    runs of ASCII white space."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    # Sums of byte values times powers of an odd number; a word's place cancels out by the inverse.
    powers, inverse = _powers(_STEP, len(data)), _powers(pow(_STEP, -1, 1 << 64), len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * powers, dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return hashes, np.searchsorted(starts, begins)


def shingles(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of five words within a text, and the text's number. A text of fewer
    words has one run, of all of them; one without words has none."""
    lengths = np.diff(starts)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(words)) - starts[owner]
    runs = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        inside = place + k < lengths[owner]
        following = np.concatenate([words[k:], np.zeros(min(k, len(words)), np.uint64)])
        runs = mixed(runs + np.uint64(_STEP)) + np.where(inside, following, np.uint64(0))
    whole = place <= np.maximum(lengths[owner] - WORDS, 0)
    return mixed(runs[whole]), owner[whole]


def batches(texts: list[bytes] | list[str]):
    """Ranges of ``texts`` of a bounded number of bytes (or characters), or one text."""
    begin = 0
    while begin < len(texts):
        end, size = begin, 0
        while end < len(texts) and (end == begin or size + len(texts[end]) <= BATCH_BYTES):
            size += len(texts[end])
            end += 1
        yield begin, end
        begin = end
