"""Principal components of one-hot vectors, worked out from the number of rows of each category.

The covariance of one-hot vectors is a diagonal matrix of the categories' shares less the product of
the vector of shares with itself. So its components follow from the counts alone, and no matrix of
all pairs of categories is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _offset(sizes: np.ndarray, weights: np.ndarray, n: int) -> float:
    """How far the variance (times all rows) that lies between ``sizes[n]`` and the next smaller
    size is below ``sizes[n]``. There the sum of ``weights / (sizes - variance)`` equals all rows."""
    if n == len(sizes) - 1:
        return float(sizes[n])  # one-hot vectors add up to 1, so in one direction nothing varies
    rows = (weights / sizes).sum()
    low, high = 0.0, float(sizes[n] - sizes[n + 1])
    while low < (middle := (low + high) / 2) < high:
        if (weights / (sizes - sizes[n] + middle)).sum() > rows:
            low = middle
        else:
            high = middle
    return middle


def one_hot_components(counts: Sequence[tuple[int, int]], k: int, rows: Column, tie: Column) -> list[Column]:
    """A category's values in the ``k`` components of largest variance, which have length 1.

    ``counts`` lists each distinct number of rows with the number of categories that have it.
    ``rows`` is the category's number of rows, and ``tie`` its place, from 0, among those with as many.
    Fewer than ``k`` categories is an error.
    """
    if sum(m for _, m in counts) < k:
        raise ValueError(f"{sum(m for _, m in counts)} categories cannot give {k} principal components")
    sizes, ties = np.array(sorted(counts, reverse=True), np.int64).reshape(-1, 2).T
    weights = ties * sizes.astype(float) ** 2
    found: list[Column] = []
    for n, (size, tied) in enumerate(zip(sizes.tolist(), ties.tolist())):
        # Categories of one size vary against each other: each against all before it.
        for t in range(1, min(tied, k - len(found) + 1)):
            length = (t * (t + 1)) ** 0.5
            value = F.when(tie < t, 1 / length).when(tie == t, -t / length).otherwise(0.0)
            found.append(F.when(rows == size, value).otherwise(0.0))
        if len(found) >= k:
            break
        offset = _offset(sizes, weights, n)
        length = float(np.sqrt((weights / (sizes - size + offset) ** 2).sum()))
        found.append(rows / (rows - size + F.lit(offset)) / length)
    return found
