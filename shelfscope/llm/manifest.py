"""A manifest of a data set: one digest for all rows, and a proof for each that it belongs there.

Digests form trees. Every node has a label, its place in an order in which children come before
their parents, and each digest is a message to the parent's label. Nodes are taken in the order of
labels from a priority queue, which holds no more messages than a tree has levels. Then all goes
backwards: parents send each child the rest of its proof.

The queue is as large as the data set. So nodes are dealt out in blocks, each the lower part of a
tree: within a block messages wait in the task's memory, and those to nodes above it go through a
table to the tasks that need them.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelfscope.llm.storage import new_folder, stored

#: A block has nodes of so many levels, so with two children for each at most 1024 at the lowest.
LEVELS = 10
PROOF = [StructField(name, ArrayType(StringType())) for name in ("before", "after", "tops")]


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row as lower-case hex. Values are written as text after their size in bytes
    and a colon, NULL as a dash."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def folded(digest: Column, before: Column, after: Column) -> Column:
    """The digest at the top, from that of a row and its proof."""
    step = lambda below, beside: F.sha2(F.concat(beside["before"], below, beside["after"]), 256)
    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), digest, step)


def _digest(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class Block:
    """The nodes above ``digests``, ``levels`` levels up to one at the top. Each has up to ``fanout``
    children. ``below`` holds the digests of a node's children."""

    def __init__(self, digests: list[str], levels: int, fanout: int):
        self.last, self.levels, self.fanout = len(digests) - 1, levels, fanout
        self.below: dict[tuple[int, int], list[str]] = {}
        queue: list[tuple] = []
        top = digests[0]
        for place, digest in enumerate(digests if levels else []):
            heappush(queue, (*self.label(1, place // fanout), place, digest))
            while queue and queue[0][0] <= place:  # all that such a node waits for has come
                label, node = queue[0][:2], queue[0][2] // fanout
                level, found = label[1], []
                while queue and queue[0][:2] == label:
                    found.append(heappop(queue)[3])
                self.below[level, node] = found
                top = _digest(found)
                if level < levels:
                    heappush(queue, (*self.label(level + 1, node // fanout), node, top))
        self.top = top

    def label(self, level: int, node: int) -> tuple[int, int]:
        """The last of the lowest nodes under a node, then its level."""
        return min((node + 1) * self.fanout**level - 1, self.last), level

    def proofs(self, before: list[str], after: list[str]) -> tuple[list[list[str]], list[list[str]]]:
        """What stands before and after each of the lowest nodes at every level, followed by
        ``before`` and ``after``, the proof of the block's top."""
        befores, afters = [before] * (self.last + 1), [after] * (self.last + 1)
        queue = [(-self.last, -self.levels, 0, before, after)]
        while queue:
            _, level, node, before, after = heappop(queue)
            if not level:
                befores[node], afters[node] = before, after
                continue
            digests = self.below[-level, node]
            for n in range(len(digests)):
                child = node * self.fanout + n
                last, below = self.label(-level - 1, child)
                beside = ["".join(digests[:n]), *before], ["".join(digests[n + 1 :]), *after]
                heappush(queue, (-last, -below, child, *beside))
        return befores, afters


def _levels(nodes: int, fanout: int) -> int:
    """The levels of a tree, or of a block of it."""
    levels = 0
    while levels < LEVELS and fanout**levels < nodes:
        levels += 1
    return levels


def _proofs(nodes: DataFrame, fanout: int, folder: str, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds the columns of ``PROOF`` to ``nodes`` (tree, number, nodes, digest; a stored table).

    The column ``nodes`` tells how many the tree has. ``above`` adds them to the tops of all trees.
    """
    size = fanout**LEVELS

    def rise(block: pa.Table) -> pa.Table:
        block = block.sort_by("number")
        first = block.slice(0, 1).to_pylist()[0]
        top = Block(block.column("digest").to_pylist(), _levels(first["nodes"], fanout), fanout).top
        up = {"tree": first["tree"], "number": first["number"] // size, "nodes": -(-first["nodes"] // size), "digest": top}
        return pa.Table.from_pylist([up])

    def descend(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("number")
        above = top.to_pylist()[0]
        levels = _levels(block.column("nodes")[0].as_py(), fanout)
        found = Block(block.column("digest").to_pylist(), levels, fanout).proofs(above["before"], above["after"])
        columns = dict(zip(["before", "after", "tops"], [*found, [above["tops"]] * block.num_rows]))
        block = block.drop_columns("block")
        for name, values in columns.items():
            block = block.append_column(name, pa.array(values, pa.list_(pa.string())))
        return block

    blocks = nodes.withColumn("block", F.expr(f"number div {size}")).groupBy("tree", "block")
    tops = nodes.select("tree", "number", "nodes", "digest", F.expr(f"number div {size}").alias("block"))
    risen = stored(
        tops.groupBy("tree", "block").applyInArrow(rise, "tree string, number long, nodes long, digest string"), f"{folder}/up"
    )
    done = risen.where("nodes > 1").isEmpty()
    proved = above(risen) if done else _proofs(risen, fanout, f"{folder}/up-proofs", above)
    return blocks.cogroup(proved.groupBy("tree", "number")).applyInArrow(descend, StructType([*nodes.schema, *PROOF]))


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Adds number, the place of each of ``rows`` (tree, ...) in its tree from 0 on, and nodes, how
    many the tree has."""
    ranged = stored(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), folder)
    tree = Window.partitionBy("tree")
    counts = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select(
        "tree", "range", (F.sum("n").over(tree.orderBy("range")) - F.col("n")).alias("start"), F.sum("n").over(tree).alias("nodes")
    )
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranged.withColumn("place", place).join(starts, ["tree", "range"]).withColumn(
        "number", F.col("place") + F.col("start")
    ).drop("range", "place", "start")


def prove(rows: DataFrame, tree: Column, order: Column, digest: Column, fanout: int = 2) -> DataFrame:
    """Adds subroot, root, before and after to ``rows``, as proof that each belongs to them.

    The rows with one value of ``tree`` (NULL is one, too) are the leaves of a tree, by ``order``.
    Every ``fanout`` nodes in a row, and those left over at the end, become the SHA-256 of their
    digests, level by level until one remains: the subroot. The subroots, in the order of ``tree``,
    form another tree in the same way, with the root at its top. ``before`` and ``after`` hold for
    each level the digests that stand beside the row's own, so ``folded`` gives the root again.

    Rows with the same order go by digest, those without one come first. Other columns stay, and
    columns with the names of new ones are replaced. An empty table gives an empty one.
    """
    folder = new_folder(rows.sparkSession, "manifest")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "before", "after")]
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("1"), tree.cast("string")), F.lit("0")).alias("tree"),
        order.alias("order"),
        digest.alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
    )

    def top(nodes: DataFrame) -> DataFrame:
        none = F.array().cast("array<string>")
        return nodes.select("*", none.alias("before"), none.alias("after"), F.array("digest").alias("tops"))

    def join_trees(subroots: DataFrame) -> DataFrame:
        """One tree of the tops of all trees."""
        renamed = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
        nodes = stored(_numbered(renamed, ["of"], f"{folder}/subroots-ranged"), f"{folder}/subroots")
        return _proofs(nodes, fanout, f"{folder}/subroot-proofs", top).select(
            F.col("of").alias("tree"), F.lit(0).cast("long").alias("number"), "before", "after",
            F.array_prepend("tops", F.col("digest")).alias("tops"),
        )

    nodes = stored(_numbered(stored(leaves, f"{folder}/rows"), ["order", "digest"], f"{folder}/ranged"), f"{folder}/leaves")
    proved = _proofs(nodes, fanout, f"{folder}/proofs", join_trees)
    return proved.select(
        *[F.col("row")[c].alias(c) for c in kept],
        F.get("tops", F.lit(0)).alias("subroot"), F.get("tops", F.lit(1)).alias("root"), "before", "after",
    )
