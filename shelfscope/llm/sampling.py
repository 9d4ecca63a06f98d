"""Bounded pieces of texts, for models that learn from a sample."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def piece(text: Column, chars: int) -> Column:
    """``text``, or ``chars`` characters from a place in it that its hash draws if it is longer."""
    begin = F.pmod(F.xxhash64(text, F.lit("piece")), F.length(text) - chars + 1).cast("int") + 1
    return F.when(F.length(text) > chars, F.substring(text, begin, F.lit(chars))).otherwise(text)
