"""CSV scans with pandas-style missing values, and JSON reports read back."""

import json
import os

from pyspark.sql import functions as F

from shelfscope.functions.literals import decode_categories, decode_related
from shelfscope.sources import tables
from shelfscope.sources.csv import read_csv
from shelfscope.sources.sinks import nested_summary, save_result, write_json


def test_csv_round_trip_keeps_keys_and_nested_text(spark, scratch):
    # Made-up catalogue rows: quotes, commas and apostrophes inside nested text.
    rows = [
        ("0012345678", 'A "quoted", title', 9.5, None, None,
         "[['Kid\\'s Corner', 'Toys'], [\"Mom's\"]]", "{'Toys': 12}",
         "{'also_viewed': ['0000000001', 'B2']}", "d"),
        ("B000000002", "NA", None, "", "Brand", "[]", "{}", "{}", None),
    ]
    df = spark.createDataFrame(rows, tables.PRODUCTS_SCHEMA)
    path = f"{scratch}/products_csv"
    df.write.option("header", True).option("escape", '"').csv(path)
    back = read_csv(spark, path, tables.PRODUCTS_SCHEMA)
    got = {r["asin"]: r for r in back.collect()}
    assert set(got) == {"0012345678", "B000000002"}  # leading zeros survive
    first = got["0012345678"]
    assert first["title"] == 'A "quoted", title' and first["price"] == 9.5
    assert first["categories"] == rows[0][5]
    # pandas' missing words and empty cells read as NULL.
    second = got["B000000002"]
    assert second["title"] is None and second["imUrl"] is None and second["price"] is None
    decoded = back.select(
        "asin",
        decode_categories(F.col("categories")).alias("c"),
        decode_related(F.col("related")).alias("r"),
    ).where(F.col("asin") == "0012345678").first()
    assert decoded["c"] == [["Kid's Corner", "Toys"], ["Mom's"]]
    assert decoded["r"] == {"also_viewed": ["0000000001", "B2"]}


def test_csv_without_schema_infers_types(spark, scratch):
    path = f"{scratch}/plain_csv"
    spark.createDataFrame([(1, "x"), (2, "y")], "n int, s string").write.option(
        "header", True).csv(path)
    back = read_csv(spark, path)
    assert dict(back.dtypes) == {"n": "int", "s": "string"}


def _read_json_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".json"):
            with open(os.path.join(path, name)) as fh:
                out += [json.loads(line) for line in fh if line.strip()]
    return out


def test_nested_summary_json(spark, scratch):
    stats = spark.createDataFrame(
        [("count", 2.0, 1.0), ("mean", 1.5, None)], "statistic string, a double, b double"
    )
    write_json(nested_summary(stats, "statistic", ["a", "b"]), f"{scratch}/summary")
    (doc,) = _read_json_lines(f"{scratch}/summary")
    assert doc == {"a": {"count": 2.0, "mean": 1.5}, "b": {"count": 1.0, "mean": None}}


def test_saved_result_keeps_null_fields(spark, scratch):
    result = spark.createDataFrame([(3, None)], "count_total bigint, mean_x double")
    saved = save_result(spark, result, scratch, "task_9")
    assert saved.collect() == result.collect()
    assert _read_json_lines(f"{scratch}/task_9") == [{"count_total": 3, "mean_x": None}]
