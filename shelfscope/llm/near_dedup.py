"""Near-duplicates by BagMinHash signatures and exact overlap.

A document is the multiset of its runs of five words. A run that occurs w times drives a Poisson
process on the weights from 0 to w, cut at powers of two, each part with points of its own; for
each register of the signature the earliest point counts. Equal registers are as likely as the
weighted Jaccard similarity. Documents that agree in a band of registers are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.components import components
from shelfscope.llm.shingles import batches, mixed, shingles, word_hashes
from shelfscope.llm.storage import new_folder, small, stored, without

#: At a similarity of 0.8, a pair agrees in no band once in 14,000 times.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Members of a band's group that are compared with as many others in one go.
BLOCK = 512
_OWNER_BITS = np.uint64(16)


def _weighted(runs: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of each text with their texts and how often they occur."""
    keys = np.sort((runs >> _OWNER_BITS << _OWNER_BITS) | owner.astype(np.uint64))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return keys >> _OWNER_BITS, (keys & np.uint64((1 << 16) - 1)).astype(np.int64), counts


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from the upper bits of ``x``."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(runs: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The BagMinHash signature of each of ``texts`` texts; infinite where it has no runs."""
    runs, owner, weight = _weighted(runs, owner)
    registers = np.full(texts * REGISTERS, np.inf)
    parts = []
    below, upto = 0, 1
    while len(runs) and below < weight.max():  # the part of the weights from `below` to `upto`
        some = weight > below
        parts.append((mixed(runs[some] + np.uint64(upto)), owner[some], weight[some], below, upto))
        below, upto = upto, 2 * upto
    if not parts:
        return registers.reshape(texts, REGISTERS)
    state = np.concatenate([p[0] for p in parts])
    text = np.concatenate([p[1] for p in parts])
    limit = np.concatenate([p[2] for p in parts])
    low = np.concatenate([np.full(len(p[0]), p[3]) for p in parts])
    size = np.concatenate([np.full(len(p[0]), p[4] - p[3]) for p in parts])
    time = np.zeros(len(state))
    while len(state):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(state)) / size
        other = mixed(state ^ np.uint64(0xD1B54A32D192ED03))
        register = ((other & np.uint64(0xFFFFFFFF)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
        inside = low + size * _uniform(mixed(other)) <= limit
        np.minimum.at(registers, (text * REGISTERS + register)[inside], time[inside])
        # Points come in order, so a part is done once it is later than every register.
        on = time < registers.reshape(texts, REGISTERS).max(1)[text]
        state, text, limit, low, size, time = state[on], text[on], limit[on], low[on], size[on], time[on]
    return registers.reshape(texts, REGISTERS)


def _signed(texts: list[str | None]) -> tuple[list[int], list[list[int]]]:
    """A hash of each text's words in order, and of each band of its signature."""
    data = [(text or "").encode("utf-8", "replace") for text in texts]
    order_hashes, bands = [], []
    for begin, end in batches(data):
        for at in range(begin, end, 1 << 15):
            upto = min(end, at + (1 << 15))
            words, starts = word_hashes(data[at:upto])
            runs, owner = shingles(words, starts)
            table = signatures(runs, owner, upto - at).view(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.full(table.shape[:2], 1, np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
            for row in range(ROWS):
                keys = mixed(keys ^ table[:, :, row]) + np.uint64(row)
            bands += keys.view(np.int64).tolist()
            place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(words + place.astype(np.uint64)), dtype=np.uint64)])
            order_hashes += (sums[starts[1:]] - sums[starts[:-1]]).view(np.int64).tolist()
    return order_hashes, bands


def _elements(texts: list[str | None]) -> list[bytes]:
    """The runs of each text as sorted numbers, the n-th occurrence of a run being one of its own,
    so that the overlap of multisets is that of sets."""
    found = []
    for text in texts:
        runs = np.sort(shingles(*word_hashes([(text or "").encode("utf-8", "replace")]))[0])
        new = np.concatenate([[True], runs[1:] != runs[:-1]]) if len(runs) else np.zeros(0, bool)
        again = np.arange(len(runs)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(runs) else runs
        found.append(np.sort(mixed(runs + again.astype(np.uint64)) >> np.uint64(16)).tobytes())
    return found


def _similarities(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The weighted Jaccard similarity of each of ``left`` with each of ``right``."""
    sizes = [np.array([len(x) for x in side], np.float64) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    shared = np.intersect1d(np.unique(values[0]), np.unique(values[1]), assume_unique=True)
    overlap = np.zeros((len(left), len(right)))
    for begin in range(0, len(shared), 8192):
        part = shared[begin : begin + 8192]
        has = []
        for side, all_values, lengths in zip((left, right), values, sizes):
            at = np.minimum(np.searchsorted(part, all_values), len(part) - 1)
            hit = part[at] == all_values
            table = np.zeros((len(side), len(part)), np.float32)
            table[np.repeat(np.arange(len(side)), lengths.astype(int))[hit], at[hit]] = 1
            has.append(table)
        overlap += has[0] @ has[1].T
    return overlap / np.maximum(sizes[0][:, None] + sizes[1][None] - overlap, 1)


def _numbers(values: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(v, np.uint64) for v in values]


def _verified(pairs: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least so similar."""

    def check(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            keep = []
            for x, y in zip(_numbers(part["x"]), _numbers(part["y"])):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= similarity * max(1, len(x) + len(y) - both))
            yield part.loc[keep, ["a", "b"]]

    x = contents.select(F.col("id").alias("a"), F.col("elements").alias("x"))
    y = contents.select(F.col("id").alias("b"), F.col("elements").alias("y"))
    return pairs.join(y, "b").join(x, "a").mapInPandas(check, "a long, b long")


def _compare_rest(groups: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """Links between members of ``groups`` (band, id, component) that lie in different components.

    Whoever isn't in its group's largest component is compared with all other members, in blocks.
    A block gives at most as many links as connect what it found.
    """
    sizes = groups.groupBy("band", "component").agg(F.count(F.lit(1)).alias("rows"))
    main = (
        sizes.groupBy("band")
        .agg(F.max(F.struct("rows", "component")).alias("main"), F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(
            "band", F.col("main.component").alias("main"),
            F.ceil(F.col("rows") / BLOCK).alias("blocks"),
            F.ceil((F.col("rows") - F.col("main.rows")) / BLOCK).alias("outer_blocks"),
        )
    )
    members = groups.join(main, "band")
    draw = F.xxhash64("id")
    every = members.select(
        "band", "id", "component", F.lit(False).alias("outer"), F.pmod(draw, "blocks").alias("j"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("outer_blocks") - 1)).alias("i"),
    )
    outer = members.where("component != main").select(
        "band", "id", "component", F.lit(True).alias("outer"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("j"),
        F.pmod(draw, "outer_blocks").alias("i"),
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        rows, others = block[block["outer"]], block[~block["outer"]]
        if not len(rows) or not len(others):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        close = _similarities(_numbers(rows["elements"]), _numbers(others["elements"])) >= similarity
        close &= rows["component"].to_numpy()[:, None] != others["component"].to_numpy()[None]
        found, root = [], {}

        def top(x: int) -> int:
            while root.get(x, x) != x:
                x = root[x]
            return x

        ids, other_ids = rows["id"].to_numpy(), others["id"].to_numpy()
        parts, other_parts = rows["component"].to_numpy(), others["component"].to_numpy()
        for i, j in zip(*np.nonzero(close)):
            p, q = top(parts[i]), top(other_parts[j])
            if p != q:
                root[max(p, q)] = min(p, q)
                found.append((ids[i], other_ids[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return every.unionByName(outer).join(contents, "id").groupBy("band", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The class of each row of ``docs`` (doc_id, text): doc_id, class_id and kept.

    Two texts are linked if the multisets of their runs of five words have a weighted Jaccard
    similarity of at least ``similarity``; classes are what links connect. A text of fewer than
    five words is one run. Texts without words, NULL among them, are equal to each other.
    ``class_id`` is the smallest doc_id of the class, and that row is kept. Rows of one doc_id are
    one document, in the class of each of its texts; a row without doc_id has no class and is
    kept. Other columns are ignored.

    Copies are compared once. In each band's group all are first compared with its first member;
    only where that leaves several components are the others compared with each other.
    """
    folder = new_folder(docs.sparkSession, "near-dedup")

    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["words"], part["bands"] = _signed(part.pop("text").tolist())
            yield part

    def unfold(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["elements"] = _elements(part.pop("text").tolist())
            yield part

    texts = docs.select("doc_id", "text")
    signed = stored(
        texts.where("doc_id is not null").mapInPandas(sign, "doc_id long, words long, bands array<long>"), f"{folder}/signed"
    )
    distinct = stored(
        signed.groupBy("words").agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands"), F.count(F.lit(1)).alias("n")),
        f"{folder}/distinct",
    )
    banded = distinct.select("id", F.explode("bands").alias("band"))
    groups = stored(
        banded.groupBy("band").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1"),
        f"{folder}/groups",
    )
    members = stored(banded.join(small(groups), "band").select("band", "id", "first", "rows"), f"{folder}/members")
    candidates = stored(members.select("id").distinct(), f"{folder}/candidates")
    contents = stored(
        texts.withColumnRenamed("doc_id", "id").join(small(candidates), "id").mapInPandas(unfold, "id long, elements binary"),
        f"{folder}/contents",
    )
    pairs = members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_verified(pairs, contents, similarity), f"{folder}/links")

    near = components(links)
    known = small(near).withColumnRenamed("node", "id")
    rest = stored(
        members.where("id != first and rows > 2")
        .join(known, "id", "left")
        .select("band", "id", F.coalesce("component", "id").alias("component")),
        f"{folder}/rest",
    )
    more = stored(_compare_rest(rest, contents, similarity), f"{folder}/more")
    copies = signed.join(distinct.where("n > 1").select("words", "id"), "words").where("doc_id != id")
    all_links = links.unionByName(more).unionByName(copies.select(F.col("id").alias("a"), F.col("doc_id").alias("b")))
    classes = small(components(all_links)).withColumnRenamed("node", "doc_id")
    class_id = F.coalesce("component", "doc_id")
    return (
        docs.select("doc_id")
        .join(classes, "doc_id", "left")
        .select("doc_id", class_id.alias("class_id"), (F.col("doc_id").isNull() | (class_id == F.col("doc_id"))).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each class, as ``near_duplicates`` has them."""
    found = near_duplicates(docs).where("not kept").select("doc_id")
    return without(docs, stored(found, new_folder(docs.sparkSession, "near-dedup-dropped")))
