import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_library(spark):
    paths = [ROOT, os.environ.get("PYTHONPATH", "")]
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))


@pytest.fixture()
def odd_documents(spark):
    """Made-up documents with repeated rows, NULLs, an empty and a long text, and columns whose
    names the operators use themselves."""
    rows = [
        (1, "one two three four five six", "en", "b", 9, "x"),
        (1, "one two three four five six", "en", "b", 9, "x"),
        (2, "one  two three\nfour five six", "en", "b", 9, None),
        (3, "", None, None, None, "y"),
        (4, None, "en", "a", None, "y"),
        (None, "sieben acht neun zehn elf zwölf", "de", None, 1, "z"),
        (5, "word " * 30_000, "en", "a", 2, "z"),
        (6, "12 34 !!", "de", "a", 2, "z"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int, digest string")
