"""Exact, near and passage duplicates against plain Python over small made-up texts."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfscope.llm.components import components
from shelfscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from shelfscope.llm.line_dedup import align, delete_repeated_passages
from shelfscope.llm.near_dedup import drop_near_duplicates, near_duplicates, signatures
from shelfscope.llm.shingles import shingles, word_hashes


def _runs(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def _similarity(a, b):
    both = sum((_runs(a) & _runs(b)).values())
    return both / (sum(_runs(a).values()) + sum(_runs(b).values()) - both)


def test_exact_groups(odd_documents):
    rows = [tuple(r)[:4] for r in exact_duplicates(odd_documents).collect()]
    assert sorted(rows, key=str) == sorted(
        [(1, 1, 3, True), (1, 1, 3, False), (2, 1, 3, False), (3, 3, 2, True), (4, 3, 2, False),
         (None, None, 1, True), (5, 5, 1, True), (6, 6, 1, True)], key=str)
    kept = drop_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r[0] or 0 for r in kept.collect()) == [0, 1, 3, 5, 6]
    assert exact_duplicates(odd_documents.limit(0)).isEmpty()


def test_copies_are_dropped_row_by_row(spark):
    rows = [(1, "Y"), (5, "X"), (5, "Y"), (None, "Z"), (None, "Z"), (None, "Y")]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "Y"), (5, "X"), (None, "Z")]


def test_unlike_texts_with_one_digest_stay_apart(spark):
    docs = spark.createDataFrame([(i, f"text {i % 7}") for i in range(60)], "doc_id long, text string")
    found = exact_duplicates(docs, lambda text: F.lit(b"same")).collect()
    assert all(r["keep_id"] == r["doc_id"] % 7 and r["kept"] == (r["doc_id"] < 7) for r in found)
    assert {r["group_size"] for r in found} == {8, 9}


def test_signatures_estimate_weighted_similarity():
    # Made-up texts with repeated words.
    draw = random.Random(3)
    guesses, truths = [], []
    for n in range(60):
        a = [draw.choice("abc") for _ in range(300)]
        b = [draw.choice("abcxyz") if draw.random() < n / 300 else w for w in a]
        texts = [" ".join(a), " ".join(b)]
        runs, owner = shingles(*word_hashes([t.encode() for t in texts]))
        one, two = signatures(runs, owner, 2)
        guesses.append((one == two).mean())
        truths.append(_similarity(*texts))
    errors = np.array(guesses) - np.array(truths)
    assert abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.2


def test_near_classes_equal_brute_force(spark):
    # Made-up texts: chains of edited copies, whose ends are unlike, between unrelated texts.
    draw = random.Random(5)
    texts = []
    for _ in range(12):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([7, 60, 200]))]
        for _ in range(12):
            words = list(words)
            for _ in range(draw.randrange(1 + len(words) // 50)):
                words[draw.randrange(len(words))] = f"e{draw.randrange(5000)}"
            texts.append(" ".join(words))
    ids = list(range(len(texts)))
    for i in ids:
        for j in range(i):
            if _similarity(texts[i], texts[j]) >= 0.8 and ids[i] != ids[j]:
                low, high = sorted((ids[i], ids[j]))
                ids = [low if x == high else x for x in ids]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()} == dict(enumerate(ids))


def test_near_classes_of_odd_rows(odd_documents):
    found = {(r["doc_id"], r["class_id"], r["kept"]) for r in near_duplicates(odd_documents).collect()}
    assert found == {(1, 1, True), (2, 1, False), (3, 3, True), (4, 3, False), (None, None, True), (5, 5, True), (6, 6, True)}
    assert drop_near_duplicates(odd_documents).columns == odd_documents.columns
    assert near_duplicates(odd_documents.limit(0)).isEmpty()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    found = dict(tuple(r) for r in components(links).collect())
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def _without_repeats(lines, earlier, least=20):
    """The lines that lie in no run of ``least`` words that one of the ``earlier`` documents has."""
    gone = set()
    for other in earlier:
        for i in range(len(lines)):
            for j in range(len(other)):
                size = 0
                while i + size < len(lines) and j + size < len(other) and lines[i + size] == other[j + size]:
                    size += 1
                if sum(len(line.split()) for line in lines[i : i + size]) >= least:
                    gone.update(range(i, i + size))
    return [line for i, line in enumerate(lines) if i not in gone]


def test_patience_diff_matches_unique_lines_in_order():
    assert align([1, 2, 3, 9, 4], [1, 7, 3, 4]) == [(0, 0), (2, 2), (4, 3)]
    assert align([5, 1, 2, 3, 6], [7, 3, 1, 2, 8]) == [(1, 2), (2, 3)]
    assert align([5, 0, 0, 6], [7, 0, 8, 0]) == [] == align([], [1])
    draw = random.Random(2)
    for _ in range(200):
        a, b = ([draw.randrange(9) for _ in range(draw.randrange(12))] for _ in "ab")
        found = align(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(i < k and j < m for (i, j), (k, m) in zip(found, found[1:]))


def test_passages_beside_clashing_columns(spark):
    passage = " ".join(f"c{k}" for k in range(25))
    rows = [(1, passage, "a", 1, 2), (2, f"{passage}\nnew", "b", 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string, _cut int, begins int")
    found = delete_repeated_passages(docs)
    assert found.columns == ["doc_id", "cut", "_cut", "begins", "text", "removed_words"]
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1, 2, passage, 0), (2, "b", 3, 4, "new", 25)]


def test_passages_equal_brute_force(spark):
    # Made-up documents of few different lines: passages repeat, swap places and overlap.
    draw = random.Random(8)
    lines = [" ".join(f"w{i}" for _ in range(draw.choice([1, 4, 9, 15, 25]))) for i in range(12)]
    texts = [[draw.choice(lines) for _ in range(draw.randrange(1, 12))] for _ in range(80)]
    docs = spark.createDataFrame([(i, "\n".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["removed_words"]) for r in delete_repeated_passages(docs).collect()}
    for i, text in enumerate(texts):
        left = "\n".join(_without_repeats(text, texts[:i]))
        assert found[i] == (left, len(" ".join(text).split()) - len(left.split()))


def test_passages_that_repeat_or_swap_places_are_cut(spark):
    one, two = ("\n".join(" ".join(f"{name}{i}{k}" for k in range(10)) for i in range(3)) for name in "pq")
    rows = [(1, f"{one}\nbetween\n{one}\n{two}"), (2, f"start\n{two}\nmiddle\n{one}\nend\n{one}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["removed_words"]) for r in delete_repeated_passages(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("start\nmiddle\nend", 90)}


def test_passages_of_lines_from_many_documents_are_cut(spark):
    # Each line was first used in another document; document 5 is the first that has them together.
    lines = [" ".join(f"s{i}{k}" for k in range(12)) for i in range(5)]
    rows = [*enumerate(lines), (5, "\n".join(lines)), (6, "\n".join(["new", *lines, "end"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["removed_words"]) for r in delete_repeated_passages(docs).collect()}
    assert found == {i: (text, 0) for i, text in rows[:6]} | {6: ("new\nend", 60)}


def test_blank_lines_do_not_hide_passages(spark):
    lines = [" ".join(f"v{i}{k}" for k in range(6)) for i in range(5)]
    rows = [(1, "\n".join(lines)), (2, "start\n\n" + "\n\n \u00a0\n".join(lines) + "\n\nend"), (3, "\n" + "\n\n".join(lines) + "\n\n"), (4, " \n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["removed_words"]) for r in delete_repeated_passages(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("start\n\nend", 30), 3: ("", 30), 4: (" \n\n", 0)}


def test_passages_are_cut_from_the_later_document(spark, odd_documents):
    passage = "\n".join(" ".join(f"p{i}{k}" for k in range(10)) for i in range(3))
    rows = [(1, f"start a\n{passage}\nend a"), (2, f"start b\n{passage}\nend b"), (3, passage), (4, "start a\nother"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["removed_words"]) for r in delete_repeated_passages(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("start b\nend b", 30), 3: ("", 30), 4: ("start a\nother", 0), 5: (None, 0)}
    # Made-up paragraphs on one line each: one changed word saves its own sentence alone.
    first = " ".join(f"a{k}" for k in range(15)) + "."
    second = " ".join(f"b{k}" for k in range(15)) + "."
    rows = [(1, f"Start. {first} {second} Old end."), (2, f"New start!  {first} {second} New\nend."), (3, f"{first} {second}\nEnd."),
            (4, f"{first} {second.replace('b7', 'x')}")]
    found = delete_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r["doc_id"]: (r["text"], r["removed_words"]) for r in found}
    assert texts == {1: (rows[0][1], 0), 2: ("New start! New\nend.", 30), 3: ("End.", 30), 4: (rows[3][1], 0)}
    assert delete_repeated_passages(odd_documents).count() == odd_documents.count()
    assert delete_repeated_passages(odd_documents.limit(0)).isEmpty()
