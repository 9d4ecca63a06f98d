"""CSV scans with pandas-style missing values.

Exports of the catalogue arrive as CSV with doubled quotes inside quoted cells. Spark's CSV
reader needs ``escape='"'`` for that, and it keeps pandas' missing-value words such as ``NA``
as text, so known tables are read as text, the missing words are nulled, and then each column is
converted with ``try_cast``. Keys stay text so that leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfscope.functions.missing import MISSING_TOKENS


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Partitioned CSV scan with a header row.

    With ``schema``, its columns are found by their names in the header, whatever their order and
    whatever else there is; one that the header lacks is NULL. pandas' missing words become NULL
    and each column is converted to its declared type (unconvertible cells become NULL). Without
    it, types are inferred. ``multi_line`` allows line breaks in quoted cells but stops Spark
    from splitting a file across tasks, so it is off by default.
    """
    reader = spark.read.option("header", True).option("escape", '"').option(
        "multiLine", multi_line
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    raw = reader.csv(path)
    raw = raw.withColumns({f.name: F.lit(None).cast("string") for f in schema.fields if f.name not in raw.columns})
    columns = []
    for f in schema.fields:
        cell = F.when(~F.col(f.name).isin(*MISSING_TOKENS), F.col(f.name))
        if not isinstance(f.dataType, StringType):
            cell = cell.try_cast(f.dataType)
        columns.append(cell.alias(f.name))
    return raw.select(*columns)
