"""What a CSV reader with pandas conventions counts as a missing cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

# The text values that pandas' CSV reader turns into NaN by default, compared exactly.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(field: StructField) -> Column:
    """True when the cell is NULL, a floating NaN, or text equal to one of the missing tokens."""
    c = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(field.dataType, StringType):
        return c.isNull() | c.isin(*MISSING_TOKENS)
    return c.isNull()
