"""The corpus pipeline over small made-up documents."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_mixed_sources_repeat_and_leave_out_documents(spark, scratch):
    # Three sources of 300 documents with ten words each. The mix has 1350 documents: a is read twice,
    # the rest goes to b and c as 1 to 2, so some documents of b are left out.
    rows = [(i, "ten words " * 5, "en", "abc"[i % 3]) for i in range(900)]
    mixed = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert mixed.columns == ["doc_id", "text", "lang", "source"]
    found = Counter((r["source"], r["doc_id"]) for r in mixed.collect())
    assert Counter(source for source, _ in found.elements()) == {"a": 600, "b": 250, "c": 500}
    assert max(found.values()) == 2
    assert sum(source == "b" for source, _ in found) < 300


def test_mixed_sources_keep_rows_without_doc_id(spark, scratch):
    docs = spark.createDataFrame([(None, "a b c", "en", "a"), (1, "d e f", "en", "a")], SCHEMA)
    mixed = corpus_pipeline.mixed_sources(spark, docs, scratch)
    assert {r["doc_id"] for r in mixed.collect()} == {None, 1}


def test_pipeline_packs_each_text_that_stays(spark, scratch):
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choice("aaeioubcdf") for _ in range(5)) for _ in range(80)) for _ in range(60)]
    rows = [(i, text, "en", "a") for i, text in enumerate(texts)]
    rows += [(100 + i, text, "en", "a") for i, text in enumerate(texts[:20])]  # copies
    rows += [(200 + i, text + " ending", "en", "a") for i, text in enumerate(texts[:20])]  # near copies
    rows += [(300, "12 34 !!", "en", "a"), (301, None, None, None), (302, "", "en", "a")]  # no language
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} <= set(range(60))
    assert len(packed) == 90 and all(r["tokens"] == 80 for r in packed)


def test_pipeline_keeps_documents_without_labels(spark, scratch):
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choice("aeioubcdf") for _ in range(5)) for _ in range(30)) for _ in range(20)]
    rows = [(i, text, None, "a") for i, text in enumerate(texts)] + [(50, "12 34", None, "a"), (51, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} == set(range(20))


def test_pipeline_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()
