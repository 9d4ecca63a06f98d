"""Vote counts, years, tokens and rounding from review text fields."""

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.text import (
    first_year,
    helpful_votes,
    round_half_even,
    tokenize,
    total_votes,
)


@pytest.mark.parametrize(
    "text, helpful, total",
    [("[2, 3]", 2, 3), ("[ 3,5 ]", 3, 5), ("[]", None, None), ("n/a", None, None),
     ("[7]", 7, 7), (None, None, None), ("[9, 2]", 9, 2)],
)
def test_votes(spark, text, helpful, total):
    row = spark.createDataFrame([(text,)], "h string").select(
        helpful_votes(F.col("h")).alias("a"), total_votes(F.col("h")).alias("b")
    ).first()
    assert (row["a"], row["b"]) == (helpful, total)


@pytest.mark.parametrize(
    "text, year", [("09 3, 2009", 2009), ("2009-09-03", 2009), ("unknown", None), (None, None)]
)
def test_first_year(spark, text, year):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(first_year(F.col("t")).alias("y")).first()["y"] == year


def test_tokens_keep_edge_empties_and_collapse_runs(spark):
    df = spark.createDataFrame([(" Baby  Wipes 2-Pack\t& More ",), ("",)], "t string")
    rows = df.select(tokenize(F.col("t")).alias("k")).collect()
    assert rows[0]["k"] == ["", "baby", "wipes", "2-pack", "&", "more", ""]
    assert rows[1]["k"] == [""]


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [0.125, 1.015, 0.545, 2.675, -0.125, 1e6 + 0.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["r"] for r in df.select(round_half_even(F.col("x")).alias("r")).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
