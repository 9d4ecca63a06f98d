"""Languages, quality, shards, mixes, URL rules, batches and search over small made-up rows."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from shelfscope.llm.language import fit_language_model, identify, language_sample, predict_languages, train_language_model
from shelfscope.llm.mixing import fill_targets, mix_by_rank, route
from shelfscope.llm.packing import best_limits, pack
from shelfscope.llm.quality import fit_quality_model, quality, score_quality, train_quality_model
from shelfscope.llm.shards import byte_shards
from shelfscope.llm.url_filter import Rule, judge_urls
from shelfscope.llm.vector_search import nearest, quantized


def _texts(letters, count, draw):
    return [" ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(60)) for _ in range(count)]


def test_languages(spark, odd_documents):
    # Made-up languages that prefer different letters.
    draw = random.Random(1)
    a, b = _texts("aaaeioubcd", 80, draw), _texts("aeioufghkk", 80, draw)
    model = fit_language_model(a[:60] + b[:60], ["a"] * 60 + ["b"] * 60)
    docs = spark.createDataFrame([(t,) for t in [*a[60:], *b[60:], None, "", "12 😀!", "жжж шшш " * 50]], "text string")
    found = [(r["lang_pred"], r["rejected"]) for r in predict_languages(docs.coalesce(1), model).collect()]
    assert found[:43] == [("a", False)] * 20 + [("b", False)] * 20 + [("und", True)] * 3
    assert found[43][1]
    odd = predict_languages(odd_documents, train_language_model(odd_documents)).collect()
    assert len(odd) == 8 and all(0 <= r["score"] <= 1 for r in odd)
    assert train_language_model(odd_documents.limit(0)) is None


def test_languages_of_texts_do_not_depend_on_others():
    # Short made-up texts, for which a letter before them could decide.
    draw = random.Random(11)
    words = lambda letters: " ".join("".join(draw.choice(letters) for _ in range(draw.randrange(1, 5))) for _ in range(30))
    model = fit_language_model([words("aeioul") for _ in range(60)] + [words("aeioux") for _ in range(60)], ["p"] * 60 + ["q"] * 60)
    texts = ["".join(draw.choice("aeioulx") for _ in range(draw.randrange(1, 4))) for _ in range(300)]
    together = identify(model, texts)
    alone = [identify(model, [text]).iloc[0] for text in texts]
    assert [tuple(row) for row in alone] == [tuple(row) for _, row in together.iterrows()]


def test_without_a_language_model_only_texts_without_letters_are_rejected(odd_documents):
    found = predict_languages(odd_documents, None).collect()
    assert {r["lang_pred"] for r in found} == {"und"}
    assert {r["doc_id"] for r in found if r["rejected"]} == {3, 4, 6}


def test_languages_with_many_letters():
    # Made-up languages, each of 300 letters that lie above U+4E00; half of them are the same.
    draw = random.Random(6)
    a, b = (_texts([chr(0x4E00 + i) for i in range(begin, begin + 300)], 80, draw) for begin in (0, 150))
    model = fit_language_model(a[:60] + b[:60], ["a"] * 60 + ["b"] * 60)
    found = identify(model, a[60:] + b[60:])
    assert found["lang_pred"].tolist() == ["a"] * 20 + ["b"] * 20
    assert not found["rejected"].any()


def test_models_learn_from_long_texts(spark):
    # Made-up texts; those of b are all longer than what a sample takes of one text.
    draw = random.Random(9)
    a, b = _texts("aaaeioubcd", 20, draw), [text * 60 for text in _texts("aeioufghkk", 20, draw)]
    rows = [(i, text, "ab"[i >= 20], int(i >= 20)) for i, text in enumerate(a + b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    texts, langs = language_sample(docs)
    assert set(langs) == {"a", "b"} and max(map(len, texts)) == 20_000
    assert all(any(text in whole for whole in a + b) for text in texts)
    assert train_quality_model(docs, docs.select("doc_id", "label")) is not None


def test_quality(spark, odd_documents):
    # Made-up junk is shouted or repeats a sign after each word.
    draw = random.Random(2)
    good = _texts("aeioubcdfg", 200, draw)
    junk = [t.upper() if i % 2 else t.replace(" ", "### ") for i, t in enumerate(_texts("aeioubcdfg", 200, draw))]
    texts = [t.encode() for t in good[:150] + junk[:150]]
    model = fit_quality_model(texts, [1] * 150 + [0] * 150, [1.0] * 300, rounds=150)
    held = quality(model, good[150:] + junk[150:])
    assert ((held >= 0.5) == (np.arange(100) < 50)).mean() > 0.95
    long = quality(model, ["word " * 400_000, "", None])
    assert ((long >= 0) & (long <= 1)).all() and long[1] == long[2]
    assert score_quality(odd_documents, model).count() == 8


def test_shards(spark, odd_documents):
    draw = random.Random(4)
    docs = spark.createDataFrame([(i, "x" * draw.randrange(60) if i % 3 else "copy" * 9) for i in range(3000)], "doc_id long, text string")
    rows = byte_shards(docs, 8).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == 3000 and len(sizes) == 8
    assert max(sizes.values()) - min(sizes.values()) <= 0.05 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert byte_shards(odd_documents, 3).count() == 8
    assert byte_shards(odd_documents.limit(0), 3).isEmpty()


def test_targets_and_flow():
    assert fill_targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, 60, 2) == {"a": 20, "b": 40}
    # A supply in both sources serves the one that lacks its own; repeats come last.
    taken = route({"a": (10, ["a"]), "b": (10, ["b"]), "ab": (10, ["a", "b"])}, {"a": 20, "b": 10}, 2)
    assert taken == {"a": 10, "b": 10, "ab": 10}
    assert sum(route({"a": (10, ["a"])}, {"a": 50}, 2).values()) == 20


def test_mix(spark, odd_documents):
    draw = random.Random(6)
    rows = [(i, "w " * draw.randrange(1, 40), draw.choice(["a", "a", "a", "b", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_by_rank(docs).collect()
    again = {r["doc_id"]: r["copies"] for r in mix_by_rank(docs.repartition(5)).collect()}
    assert {r["doc_id"]: r["copies"] for r in found} == again and len(found) == 900
    taken = {}
    for r in found:
        assert 0 <= r["copies"] <= 2
        taken[r["target"]] = taken.get(r["target"], 0) + r["copies"] * r["size"]
    assert all(abs(words - target) <= 3 for target, words in taken.items())
    assert mix_by_rank(odd_documents).count() == 8
    assert mix_by_rank(odd_documents.limit(0)).isEmpty()


def test_bucket_limits_are_best():
    lengths, counts = np.array([1, 3, 4, 8, 9, 20]), np.array([5, 1, 7, 2, 2, 1])

    def width(limits):
        return sum(n * min(m for m in limits if m >= x) for x, n in zip(lengths, counts))

    every = [(*c, 20) for c in itertools.combinations([1, 3, 4, 8, 9], 2)]
    assert width(best_limits(lengths, counts, 3)) == min(map(width, every))


def test_batches_hold_every_word(spark, odd_documents):
    rows = [(i, "w " * (i % 90)) for i in range(800)] + [(900, "w " * 5000)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, text string"), longest=100, buckets=4, budget=400).collect()
    words = {}
    for r in packed:
        words.setdefault(r["doc_id"], []).append((r["start"], r["tokens"]))
    for doc_id, text in rows:
        upto = 0
        for start, tokens in sorted(words.get(doc_id, [])):
            assert start == upto and tokens <= 100
            upto += tokens
        assert upto == len(text.split())
    places = {(r["bucket"], r["batch"], r["slot"]) for r in packed}
    assert len(places) == len(packed) and all((r["slot"] + 1) * r["width"] <= 400 for r in packed)
    assert pack(odd_documents).agg(F.sum("tokens")).head()[0] == 3 * 6 + 6 + 30_000 + 3
    assert pack(odd_documents.limit(0)).isEmpty()


def test_urls(spark):
    rules = [Rule("block", "bad/"), Rule("allow", "good.bad/x/"), Rule("allow", "fine/")]
    urls = ["http://A.bad/q", "https://w.good.bad/x/1?y", "http://notbad/", "bad/", None, "http://bad"]
    urls += [f"http://s{i}.bad/spam/{i}" for i in range(40)] + [f"http://s{i}.fine/news/{i}" for i in range(40)]
    urls += ["http://other/spam/7", "http://other/news/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert found[0] == ("a.bad", "/q", "bad/", "block")
    assert found[1] == ("w.good.bad", "/x/1", "good.bad/x/", "allow")
    assert found[2][:3] == ("notbad", "/", None) and found[3] == found[4] == ("", "", None, "allow")
    assert found[5][:3] == ("bad", "", None)
    assert [found[i][3] for i in (86, 87)] == ["block", "allow"]
    assert judge_urls(pages.limit(0), rules).isEmpty()


def test_addresses_of_one_long_template_need_few_rules(spark):
    rules = [Rule("block", "bad/"), Rule("allow", "fine/")]
    template = "/".join(f"part{chr(97 + k)}" for k in range(25))
    urls = [f"http://bad/{template}/{i}" for i in range(20)] + [f"http://fine/x/{i}" for i in range(300)]
    urls += ["http://other/partc/7", "http://other/x/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, rules).collect()}
    assert (found[320], found[321]) == ("block", "allow")


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(700, 6)).astype(np.float32)
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [1.0, None, 2.0, 3.0, 4.0, 5.0]), (702, [float("nan")] * 6)]
    table = quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = {}
    for r in nearest(table.where("vec_id % 50 = 0"), table).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    assert len(got) == 14
    for q, found in got.items():
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:10]
        assert sorted(found) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert nearest(table.limit(0), table.limit(0)).isEmpty()


def test_copies_of_queries_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, [i, 1]) for i in range(200)], "vec_id long, vector array<long>")
    plan = nearest(table.where("vec_id % 50 = 0"), table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [task" in plan
    sent = [line for line in plan.splitlines() if "BroadcastExchange" in line]
    assert len(sent) == 1 and "length" in plan[plan.index(sent[0]) :].splitlines()[1]
