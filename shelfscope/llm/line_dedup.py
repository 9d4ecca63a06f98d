"""Passages that a document shares with an earlier one, found by alignment and deleted.

Text often has a whole paragraph on a line, and one changed word would hide the rest of it. So a
line ends at a line break or after a sentence. From each line on, and up to each line, a document
has a shortest run of lines with enough words. Every longer run is made up of such runs, and
whichever document shares it has the same ones. So the hash of each such run leads to the first
document that has it. The two documents are aligned with a patience diff, and common blocks are
deleted from the later one. A diff keeps the order of lines, so passages that repeat or swap places
are then looked up in the earlier document by themselves.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.shingles import batches
from shelfscope.llm.storage import new_folder, small, stored, unused_name, without
from shelfscope.operators.joins import skew_join

#: A line ends before a line break, after a sentence, and after a full-width stop.
LINE_END = re.compile(r"[\n.!?。！？](?:(?=\s)|(?<![.!?]))")
TO_THE_END = (1 << 31) - 1
#: Pairs of documents with one earlier document that a task may align; more are spread out.
PAIRS_PER_TASK = 5_000


def split_lines(text: str) -> tuple[list[int], list[bytes]]:
    """The ends of the lines of ``text``, and each line without the white space around it. Blank
    lines belong to the line after them, or to the last one, so all lines together are the text."""
    found = (m.start() if m[0] == "\n" else m.end() for m in LINE_END.finditer(text))
    ends = sorted({*found, len(text)} - {0})
    lines = [(b, text[a:b].strip()) for a, b in zip([0, *ends], ends)]
    lines = [(end, line.encode("utf-8", "surrogatepass")) for end, line in lines if line]
    return [*[end for end, _ in lines[:-1]], len(text)], [line for _, line in lines]


def shortest_runs(words: Sequence[int], least: int) -> list[tuple[int, int]]:
    """The shortest runs of at least ``least`` words that begin or end with a line, each as its first
    line and the line after it. ``words`` counts the words before each line, and in the end all."""
    runs = []
    enough = 0  # so many lines begin a run that has enough words by now
    for end in range(1, len(words)):
        before = enough
        while words[end] - words[enough] >= least:
            enough += 1
        runs += [(begin, end) for begin in range(max(0, min(before, enough - 1)), enough)]
    return runs


def lines_and_runs(text: str, least: int) -> tuple[np.ndarray, ...]:
    """Of the lines of ``text``: hashes, the ends (after a 0), and the words before each and in all.
    Of its shortest runs: hashes, first lines, and the lines after them."""
    ends, lines = split_lines(text)
    words = [0, *accumulate([len(line.split()) for line in lines])]
    digests = b"".join([blake2b(line, digest_size=16).digest() for line in lines])
    runs = shortest_runs(words, least)
    hashes = b"".join([blake2b(digests[16 * i : 16 * j], digest_size=8).digest() for i, j in runs])
    first, after = np.array(runs, np.int32).reshape(-1, 2).T
    places = np.array([0, *ends][: len(words)], np.int32), np.array(words, np.int32)
    return np.frombuffer(digests, np.int64)[::2], *places, np.frombuffer(hashes, np.int64), first, after


def _longest_ascent(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, ascending by the first number, that ascends by the second."""
    tops: list[int] = []  # the least second number that ends an ascent of each length
    ends: list[int] = []
    before: list[int] = []
    for n, (_, place) in enumerate(pairs):
        length = bisect_left(tops, place)
        before.append(ends[length - 1] if length else -1)
        tops[length : length + 1] = [place]
        ends[length : length + 1] = [n]
    found, n = [], ends[-1] if ends else -1
    while n >= 0:
        found.append(pairs[n])
        n = before[n]
    return found[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """The places of lines of ``a`` and ``b`` that a patience diff matches, in order.

    Equal lines at both ends are matched first, then lines that each side has once, as many as keep
    their order. The parts between them are aligned in the same way.
    """
    matched, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        i, i_end, j, j_end = parts.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matched.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matched.append((i_end, j_end))
        here, there = Counter(a[i:i_end]), Counter(b[j:j_end])
        places = {line: n for n, line in enumerate(b[j:j_end], j) if there[line] == 1 == here[line]}
        anchors = _longest_ascent([(n, places[line]) for n, line in enumerate(a[i:i_end], i) if line in places])
        if anchors:
            matched += anchors
            edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            parts += [(x + 1, x_end, y + 1, y_end) for (x, y), (x_end, y_end) in zip(edges, edges[1:])]
    return sorted(matched)


def common_passages(
    lines: np.ndarray, words: list[int], other: np.ndarray, other_words: list[int], least: int
) -> list[tuple[int, int]]:
    """The parts of ``lines`` made up of runs with at least ``least`` words that ``other`` has too, each
    as its first line and the line after it, in order."""
    found, block = [], None
    gone = bytearray(len(lines))
    for i, j in [*align(lines.tolist(), other.tolist()), (-1, -1)]:
        if block and (i, j) == (block[1], block[2]):
            block = block[0], i + 1, j + 1
            continue
        if block and words[block[1]] - words[block[0]] >= least:
            found.append(block[:2])
            gone[block[0] : block[1]] = b"\1" * (block[1] - block[0])
        block = i, i + 1, j + 1
    known = set(other.tolist())
    left = [(i, j) for i, j in shortest_runs(words, least) if 0 in gone[i:j] and int(lines[i]) in known]
    if left:
        here, there = lines.tobytes(), other.tobytes()
        runs = {there[8 * i : 8 * j] for i, j in shortest_runs(other_words, least)}
        found += [(i, j) for i, j in left if here[8 * i : 8 * j] in runs]
    joined: list[tuple[int, int]] = []
    for i, j in sorted(found):
        if joined and i <= joined[-1][1]:
            i, j = joined[-1][0], max(j, joined.pop()[1])
        joined.append((i, j))
    return joined


def what_stays(runs: Iterable[tuple[int, int, int, int]]) -> tuple[list[int], list[int], int]:
    """Where the parts of a text begin that lie outside ``runs``, how long they are, and the words
    inside. The runs are sorted, may overlap, and have their ends in characters, then in words."""
    starts, sizes, removed, at, counted = [], [], 0, 0, 0
    for begin, end, word, last_word in runs:
        if begin > at:
            starts.append(at)
            sizes.append(begin - at)
        removed += max(0, last_word - max(word, counted))
        at, counted = max(at, end), max(counted, last_word)
    return [*starts, at], [*sizes, TO_THE_END], removed


def delete_repeated_passages(docs: DataFrame, least: int = 20) -> DataFrame:
    """Adds removed_words to ``docs`` (doc_id, text) and cuts repeated passages from its texts.

    A passage is a run of whole lines or sentences with at least ``least`` words that also lies in a
    document with a smaller doc_id, one by one and in order. White space around them doesn't
    count; what is before a deleted one goes with it. Of copies the first stays whole and the
    others become empty. NULL and empty texts stay as they are, and so do rows without doc_id and
    rows that share their doc_id with others. A column removed_words is replaced.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "line-dedup")

    def split(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            ids, texts = part["doc_id"].tolist(), part["text"].tolist()
            for begin, end in batches(texts):
                rows = [(i, *lines_and_runs(text, least)) for i, text in zip(ids[begin:end], texts[begin:end])]
                yield pd.DataFrame(rows, columns=["doc_id", "lines", "ends", "words", "runs", "begins", "afters"])

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    lined = stored(
        texts.mapInPandas(
            split,
            "doc_id long, lines array<long>, ends array<int>, words array<int>, "
            "runs array<long>, begins array<int>, afters array<int>",
        ),
        f"{folder}/lines",
    )
    runs = lined.select("doc_id", F.explode(F.arrays_zip("runs", "begins", "afters")).alias("run")).select(
        "doc_id", F.col("run.runs").alias("run"), F.col("run.begins").alias("begin"), F.col("run.afters").alias("after")
    )
    firsts = stored(
        runs.groupBy("run")
        .agg(F.min(F.struct("doc_id", "begin", "after")).alias("first"), F.max("doc_id").alias("last"))
        .where("first.doc_id < last")
        .select("run", F.col("first.doc_id").alias("first"), F.col("first.begin").alias("there"), F.col("first.after").alias("there_after")),
        f"{folder}/firsts",
    )
    # Repeated runs grow with the texts and soon are too many for a broadcast, so this join always
    # shuffles. Only the stretches that hold the common runs need to be aligned.
    pairs = stored(
        runs.join(firsts.hint("merge"), "run")
        .where("first < doc_id")
        .groupBy("doc_id", "first")
        .agg(F.min("begin").alias("begin"), F.max("after").alias("after"), F.min("there").alias("there"), F.max("there_after").alias("there_after")),
        f"{folder}/pairs",
    )

    def stretch(column: str, begin: str, after: str, more: int = 0) -> Column:
        return F.slice(column, F.col(begin) + 1, F.col(after) - F.col(begin) + more)

    earlier = lined.select(F.col("doc_id").alias("first"), "lines", "words")
    with_earlier = skew_join(pairs, earlier, "first", rows_per_task=PAIRS_PER_TASK).select(
        "doc_id", "begin", "after",
        stretch("lines", "there", "there_after").alias("other"),
        stretch("words", "there", "there_after", 1).alias("other_words"),
    )
    both = with_earlier.join(lined.select("doc_id", "lines", "ends", "words"), "doc_id").select(
        "doc_id", "other", "other_words",
        stretch("lines", "begin", "after").alias("lines"),
        stretch("ends", "begin", "after", 1).alias("ends"),
        stretch("words", "begin", "after", 1).alias("words"),
    )

    ends = ["begin", "end", "word", "last_word"]

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for row in part.itertuples():
                found = common_passages(row.lines, row.words.tolist(), row.other, row.other_words.tolist(), least)
                i, j = np.array(found, np.int64).reshape(-1, 2).T
                rows.append((row.doc_id, row.ends[i], row.ends[j], row.words[i], row.words[j]))
            yield pd.DataFrame(rows, columns=["doc_id", *ends])

    repeated = (
        both.mapInPandas(compare, "doc_id long, begin array<int>, end array<int>, word array<int>, last_word array<int>")
        .groupBy("doc_id")
        .agg(F.sort_array(F.flatten(F.collect_list(F.arrays_zip(*ends)))).alias("runs"))
        .select("doc_id", "runs.begin", "runs.end", "runs.word", "runs.last_word")
    )

    def join_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            columns = [[places.tolist() for places in part[c]] for c in ends]
            rows = [(i, *what_stays(zip(*runs))) for i, *runs in zip(part["doc_id"], *columns)]
            yield pd.DataFrame(rows, columns=["doc_id", "begins", "sizes", "removed"])

    cuts = stored(
        repeated.mapInPandas(join_up, "doc_id long, begins array<int>, sizes array<int>, removed long"), f"{folder}/cuts"
    )
    shared = stored(
        docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"),
        f"{folder}/shared-ids",
    )
    name = unused_name(docs, "cut")
    cut = without(cuts, shared).select("doc_id", F.struct("begins", "sizes", "removed").alias(name))
    begins, sizes = F.col(f"{name}.begins"), F.col(f"{name}.sizes")
    parts = F.transform(begins, lambda begin, i: F.substring("text", begin + 1, F.get(sizes, i)))
    left = F.array_join(parts, "")
    kept = F.when(F.get(begins, F.lit(0)) > 0, F.regexp_replace(left, r"^\s+", "")).otherwise(left)
    rest = [c for c in docs.columns if c not in ("text", "removed_words")]
    return docs.join(small(stored(cut, f"{folder}/cut")), "doc_id", "left").select(
        *rest,
        F.when(F.col(name).isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(f"{name}.removed", F.lit(0)).cast("long").alias("removed_words"),
    )
