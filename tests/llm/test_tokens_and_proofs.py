"""Token alignment, manifests and quality rules against plain Python over small made-up texts."""

import json
import os
import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscope.llm.manifest import folded, prove, row_digest
from shelfscope.llm.quality_rules import QualityRules, apply_quality_rules, fit_quality_rules, measure, train_quality_rules
from shelfscope.llm.token_alignment import Aligner, align_tokens, link_sums, score_links

# Made-up texts: split characters, byte fallback, names of special tokens, runs of white space.
TEXTS = [
    "the cat sat on the mat", "the  cat\n\n sat ", " the", "é漢字 🤖a  b", "a <s> <|endoftext|> b", "ﬁ Å ́ é　x",
    "نص عربي ٣", "👩‍👩‍👧 x", "x" * 300 + " the cat", "tab\tand\x00zero", "no ▁ mark", "", None,
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _aligned(own, text):
    """Whole texts at once, by the bytes of every token."""
    if not text:
        return 0, 0, "", []
    ids, others = own.first.encode(f" {text}", add_special_tokens=False).ids, own.second.encode(text)
    first, second = [own.first_bytes[i] for i in ids], [own.second_bytes[i] for i in others]
    if not b"".join(first) == b"".join(second) == f" {text}".encode():
        return 0, 0, "", []
    ends, other_ends = [*accumulate(map(len, first))], [*accumulate(map(len, second))]
    groups, links, i, j = [], [], 0, 0
    for end in sorted({*ends} & {*other_ends}):
        to, other = ends.index(end) + 1, other_ends.index(end) + 1
        groups.append(",".join(map(str, ids[i:to])) + "|" + ",".join(map(str, others[j:other])))
        links.append((ids[to - 1], others[other - 1]))
        i, j = to, other
    return len(ids), len(others), ";".join(groups), links


def test_alignment_equals_brute_force(spark, tokenizers):
    own = Aligner(*[open(name, "rb").read() for name in tokenizers])
    want = [_aligned(own, text) for text in TEXTS]
    assert sum(n > 0 for n, *_ in want) == 10
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    aligned = align_tokens(docs, *tokenizers).cache()
    counts = Counter(link for *_, links in want for link in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row in score_links(aligned).collect():
        n, m, groups, links = want[row["doc_id"]]
        best = sum(counts[link] == highest[link[1]] for link in links)
        assert tuple(row)[1:] == (n, m, groups, len(links), best, sum(counts[link] for link in links))


def test_known_words_before_white_space(tokenizers):
    own = Aligner(*[open(name, "rb").read() for name in tokenizers])
    texts = ["the cat", "the cat ", "cat\n", " ", "the "]
    for _ in range(2):  # words are new, then known
        for text, found in zip(texts, own.texts(texts)):
            n, m, groups, _ = _aligned(own, text)
            assert found[:3] == (n, m, groups) and n


def test_quick_encoding_equals_the_tokenizer(tokenizers):
    files = [open(name, "rb").read() for name in tokenizers]
    own, draw = Aligner(*files), random.Random(8)
    assert own.quick is not None
    # Made-up texts of any characters, and a long run of white space.
    anything = ["a", "'s", " ", "  ", "\n", "1", "!", "é", "漢", "the", "<|endoftext|>", *map(chr, range(1, 0x3000, 7))]
    for text in ["".join(draw.choices(anything, k=400)) for _ in range(50)] + [" " * 1_200_000 + "a"]:
        assert own.first_ids(text) == own.first.encode(text, add_special_tokens=False).ids


def test_other_byte_level_files_keep_their_own_rules(tokenizers):
    files = [open(name, "rb").read() for name in tokenizers]
    changed = json.loads(files[0])
    merges = changed["model"]["merges"]
    merges[0], merges[1] = merges[1], merges[0]
    own = Aligner(json.dumps(changed).encode(), files[1])
    assert own.quick is None
    n, m, groups, links = _aligned(own, "the cat")
    assert own.texts(["the cat"])[0][:3] == (n, m, groups) and n


def test_links_are_summed_in_small_parts():
    known, values = np.arange(50), [np.arange(50) % 2 == 1, np.arange(50)]
    lists = pa.ListArray.from_arrays(np.arange(0, 1_000_001, 100, np.int32), np.arange(1_000_000) % 50)
    tracemalloc.start()
    sums = link_sums(lists, known, values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (sums.T == [50, 2450]).all() and sums.shape == (2, 10_000)
    assert peak < 0.5 * lists.nbytes
    assert link_sums(lists[:0], known, values).shape == (2, 0)


def test_alignment_of_odd_rows(spark, odd_documents, tokenizers):
    found = score_links(align_tokens(odd_documents, *tokenizers).cache())
    assert found.count() == 8 and found.where("n_first = 0").count() == 2
    assert score_links(align_tokens(odd_documents.limit(0), *tokenizers)).isEmpty()


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tops(leaves, fanout):
    """The top of a tree of (digest, ids), and for each id the digests beside its own."""
    beside = {i: "" for _, ids in leaves for i in ids}
    while len(leaves) > 1:
        runs = [leaves[i : i + fanout] for i in range(0, len(leaves), fanout)]
        for run in runs:
            for n, (_, ids) in enumerate(run):
                for i in ids:
                    beside[i] += "".join(digest for m, (digest, _) in enumerate(run) if m != n)
        leaves = [(_hash(*[digest for digest, _ in run]), [i for _, ids in run for i in ids]) for run in runs]
    return leaves[0], beside


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_brute_force(spark, fanout):
    # More leaves in one tree than a block holds for two children, and trees of one, two and five.
    sizes = {None: 1, "a": 2, "b": 2500, "ä": 5}
    rows = [(i * 4 + n, lang) for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(random.Random(4).sample(rows, len(rows)), "doc_id long, lang string")
    leaf = row_digest(F.col("doc_id"), F.col("lang"))
    found = prove(docs.withColumn("leaf", leaf), F.col("lang"), F.col("doc_id"), F.col("leaf"), fanout)
    side = F.array_join(F.zip_with("before", "after", lambda a, b: F.concat(a, b)), "")
    again = folded(F.col("leaf"), F.col("before"), F.col("after"))
    got = {r["doc_id"]: r for r in found.select("*", side.alias("beside"), again.alias("again")).collect()}

    text = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    trees = [_tops([(_hash(text(i), text(lang)), [i]) for i, x in sorted(rows, key=lambda r: r[0]) if x == lang], fanout) for lang in sizes]
    (root, _), above = _tops([top for top, _ in trees], fanout)
    assert len(got) == len(rows)
    for (subroot, ids), beside in trees:
        for i in ids:
            row = got[i]
            assert (row["subroot"], row["root"], row["again"], row["beside"]) == (subroot, root, root, beside[i] + above[i])


def test_manifests_of_odd_rows(odd_documents):
    rows = odd_documents.withColumn("order", F.lit("clash")).withColumn("root", F.lit("clash"))
    found = prove(rows, F.col("lang"), F.col("doc_id"), row_digest(F.col("doc_id"), F.col("text")))
    again = folded(row_digest(F.col("doc_id"), F.col("text")), F.col("before"), F.col("after"))
    checked = found.select("*", (again == F.col("root")).alias("right"))
    assert checked.count() == 8 and checked.where("right and order = 'clash'").count() == 8
    assert prove(rows.limit(0), F.col("lang"), F.col("doc_id"), F.col("text")).isEmpty()


WORD = re.compile("[^\x20\x09-\x0D]+")


def _counts(text):
    words, seen, repeated, covered = WORD.findall(text), set(), 0, set()
    threes = Counter(zip(words, words[1:], words[2:]))
    for i in range(len(words) - 2):
        if threes[tuple(words[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, repeated, len(covered)


def test_rule_counts_equal_brute_force(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choice(["a", "b", "é ", "漢", " ", "\n", " ", "#", "a b a b\n"]) for _ in range(draw.randrange(120))) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate([*texts, None])], "doc_id long, text string")
    for row in apply_quality_rules(docs, QualityRules()).collect():
        counts = _counts(([*texts, None])[row["doc_id"]] or "")
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert tuple(row)[1:] == (*counts, failed, 1.0, not failed)


def _made_up(draw, good):
    """Sentences of made-up words; bad texts have one in three of other letters."""
    letters = lambda: "xqz" if not good and draw.random() < 0.3 else "aeinrst"
    return " ".join("".join(draw.choice(letters()) for _ in range(5)) for _ in range(80))


def test_learned_verdicts_hold_for_other_texts():
    draw = random.Random(9)
    texts = [(_made_up(draw, n % 3 > 0), int(n % 3 > 0)) for n in range(600)]
    rules = fit_quality_rules([t for t, _ in texts[:300]], [y for _, y in texts[:300]], [1.0] * 300)
    found = measure(rules, [t for t, _ in texts[300:]])
    right = (found["chance"] >= 0.5) == [y == 1 for _, y in texts[300:]]
    assert right.mean() > 0.97
    alone = [measure(rules, [t])["chance"][0] for t, _ in texts[300:]]
    assert alone == found["chance"].tolist()


def test_quality_rules_of_odd_rows(spark, odd_documents):
    labels = odd_documents.select("doc_id", F.when(F.col("source") == "b", 0).otherwise(1).alias("label"))
    rules = train_quality_rules(odd_documents, labels)
    assert rules.weights is not None
    found = apply_quality_rules(odd_documents, rules)
    assert found.count() == 8 and found.where("base_failed").count() == 8
    assert apply_quality_rules(odd_documents.limit(0), rules).isEmpty()
    assert train_quality_rules(odd_documents, labels.where("label = 1")).weights is None
