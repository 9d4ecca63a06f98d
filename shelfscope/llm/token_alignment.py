"""Which tokens of two tokenizers cover the same text.

The bytes of all tokens of a text are that text again, so their sizes say where each token ends. Bytes
where tokens of both tokenizers end cut a text into groups.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

#: How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: tiktoken fails on much longer runs of white space.
LONG_SPACE, LONGEST_SPACE = re.compile(r"\s{10000}"), 10_000
#: Texts of about so many characters are aligned together.
BLOCK_CHARACTERS = 1 << 18
BATCH_BYTES = 1 << 22
#: Links of so many texts are looked up together; an Arrow batch has those of many more.
SCORED_TEXTS = 256


#: The tokens of a text: how many each tokenizer has, their groups as text like ``5,6|9;7|2,3`` (ids
#: of the first, then of the second, for each group), and a 64-bit number for each pair of tokens
#: that end together.
Tokens = tuple[int, int, str, bytes]
NO_TOKENS: Tokens = (0, 0, "", b"")


def byte_level_characters() -> dict[str, int]:
    """The character that stands for each byte in the entries of a byte-level vocabulary: itself if
    it is printable Latin-1, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


def quick_encoding(byte_level: bytes, tokenizer: Tokenizer, entries: dict[bytes, int]) -> tiktoken.Encoding | None:
    """The tokenizer of the JSON file ``byte_level`` as tiktoken has it, which takes a fraction of the time.

    tiktoken merges neighbours whenever they are an entry together, the lowest id first. That is the same
    if ids follow the order of the merges, and each entry's own bytes are merged into it. None if the
    file is of another kind.
    """
    file = json.loads(byte_level)
    model, parts = file["model"], file.get("pre_tokenizer") or {}
    if file.get("normalizer") or parts.get("type") != "ByteLevel" or parts.get("add_prefix_space") or not parts.get("use_regex", True):
        return None
    changes = ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix")
    if model.get("type") != "BPE" or any(map(model.get, changes)):
        return None
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    merged = [model["vocab"][one + other] for one, other in pairs]
    if merged != sorted({*merged}) or sum(len(entry) == 1 for entry in entries) != 256 or len(entries) != 256 + len(merged):
        return None
    if any(len(tokenizer.model.tokenize(entry)) != 1 for entry in model["vocab"]):
        return None
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=entries, special_tokens={})


def common_ends(ends: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the tokens that end together, from where all tokens end."""
    return tuple(np.flatnonzero(np.isin(one, other, kind="table")) for one, other in ((ends, others), (others, ends)))


class Aligner:
    """Aligns a byte-level tokenizer (the contents of its JSON file) with a sentencepiece model that
    puts a space before each text (its contents)."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.first = Tokenizer.from_buffer(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        bytes_of = byte_level_characters()
        entries = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(bytes_of.get(c, 0) for c in entry) for entry in entries]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        self.first_sizes, self.second_sizes = (np.array([*map(len, x)]) for x in (self.first_bytes, self.second_bytes))
        names = [f"{i}{sign}" for sign in ",|;" for i in range(max(len(self.first_bytes), len(self.second_bytes)))]
        self.names, self.name_sizes = np.array(names, object), np.array([*map(len, names)])
        plain = self.first.get_vocab(with_added_tokens=False).values()
        self.quick = quick_encoding(byte_level, self.first, {self.first_bytes[i]: i for i in plain})

    def first_ids(self, text: str) -> list[int]:
        """The tokens that the byte-level tokenizer cuts ``text`` into."""
        if self.quick is None or len(text) > LONGEST_SPACE and LONG_SPACE.search(text):
            return self.first.encode(text, add_special_tokens=False).ids
        return self.quick.encode_ordinary(text)

    def texts(self, texts: list[str | None]) -> list[Tokens]:
        """The tokens of a space and each text; none if the text is empty or the tokens of one
        tokenizer aren't the same text."""
        found, kept = [NO_TOKENS] * len(texts), []
        for row, (text, others) in enumerate(zip(texts, self.second.encode([text or "" for text in texts], num_threads=1))):
            if text:
                ids, data = self.first_ids(f" {text}"), f" {text}".encode()
                if data == b"".join(map(self.first_bytes.__getitem__, ids)) == b"".join(map(self.second_bytes.__getitem__, others)):
                    kept.append((row, len(data), ids, others))
        if not kept:
            return found
        rows, sizes, *tokens = zip(*kept)
        counts = [[*map(len, lists)] for lists in tokens]
        ids, others = (np.fromiter(chain.from_iterable(lists), np.int64, sum(n)) for lists, n in zip(tokens, counts))
        ends, other_ends = np.cumsum(self.first_sizes[ids]), np.cumsum(self.second_sizes[others])
        last, last_other = common_ends(ends, other_ends)
        links = (ids[last] << 32 | others[last_other]).tobytes()
        groups, group_ends = self._groups(ids, others, last, last_other)
        edges = np.searchsorted(ends[last], np.cumsum(sizes)) + 1  # both tokenizers end with each text
        places, edges = group_ends[edges - 1].tolist(), edges.tolist()
        for row, n, m, begin, end, i, j in zip(rows, *counts, [0, *places], places, [0, *edges], edges):
            found[row] = n, m, groups[begin : end - 1], links[8 * i : 8 * j]
        return found

    def _groups(self, ids: np.ndarray, others: np.ndarray, last: np.ndarray, last_other: np.ndarray) -> tuple[str, np.ndarray]:
        """The groups as text, and where each ends in it. ``last`` are their last tokens."""
        kinds = len(self.names) // 3
        ids, others = ids.copy(), others.copy()
        ids[last] += kinds
        others[last_other] += 2 * kinds
        before = np.repeat(np.concatenate([[0], last_other[:-1] + 1]), np.diff(last, prepend=-1))
        after = np.repeat(last + 1, np.diff(last_other, prepend=-1))
        order = np.empty(len(ids) + len(others), np.int64)
        order[np.arange(len(ids)) + before] = ids
        order[np.arange(len(others)) + after] = others
        return "".join(self.names[order].tolist()), np.cumsum(self.name_sizes[order])[last + last_other + 1]

    def each(self, column: pa.Array) -> Iterator[Tokens]:
        """The tokens of each text in ``column``, which is worked on in blocks."""
        block, size = [], 0
        for text in column:
            block.append(text.as_py())
            size += len(block[-1] or "")
            if size >= BLOCK_CHARACTERS:
                yield from self.texts(block)
                block, size = [], 0
        yield from self.texts(block)


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """A Python worker keeps its aligner from task to task."""
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How two tokenizers cut each row of ``docs`` (doc_id, text).

    Gives doc_id, n_first and n_second (tokens), groups (text like ``5,6|9;7|2,3``: ids of the first
    tokenizer, then of the second, for each shortest run of tokens that both end together) and links
    (a number for each pair of tokens that end together: the first's id times 2**32, plus the
    second's). The first tokenizer reads a space before the text, as the second adds one. Texts that
    are NULL or empty, or that one tokenizer can't give back byte by byte, have no tokens. Repeated
    rows are rows of their own; other columns are ignored. Texts are read whole.

    The files are read on the driver and sent along, so executors need no copy.
    """
    with open(byte_level_file, "rb") as one, open(piece_file, "rb") as two:
        files = one.read(), two.read()

    def align(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*files)
        for part in parts:
            found, begin, size = [], 0, 0
            for row, tokens in enumerate(own.each(part.column("text")), 1):
                found.append(tokens)
                size += len(tokens[2]) + len(tokens[3])
                if size > BATCH_BYTES or row == part.num_rows:  # groups are longer than their texts
                    first, second, groups, links = zip(*found)
                    edges = np.concatenate([[0], np.cumsum([len(x) // 8 for x in links])]).astype(np.int32)
                    ids = part.column("doc_id").slice(begin, len(found))
                    every = pa.ListArray.from_arrays(edges, np.frombuffer(b"".join(links), np.int64))
                    counts = pa.array(first, pa.int64()), pa.array(second, pa.int64())
                    names = ["doc_id", "n_first", "n_second", "groups", "links"]
                    yield pa.RecordBatch.from_arrays([ids, *counts, pa.array(groups, pa.string()), every], names)
                    found, begin, size = [], row, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_first long, n_second long, groups string, links array<long>"
    )


def link_sums(links: pa.Array, known: np.ndarray, values: list[np.ndarray]) -> np.ndarray:
    """For each of ``values`` (a number for each of the sorted links ``known``), its sums over the
    lists in ``links``. A few lists at a time: a batch of texts has millions of links."""
    found = [np.empty((len(values), 0), np.int64)]
    for begin in range(0, len(links), SCORED_TEXTS):
        part = links.slice(begin, SCORED_TEXTS)
        at = np.searchsorted(known, part.flatten().to_numpy(zero_copy_only=False))
        edges = np.concatenate([[0], np.cumsum(part.value_lengths().to_numpy(zero_copy_only=False))])
        found.append(np.array([np.diff(np.concatenate([[0], np.cumsum(x[at])])[edges]) for x in values], np.int64))
    return np.concatenate(found, axis=1)


def score_links(aligned: DataFrame) -> DataFrame:
    """Adds n_links, n_best and count_sum to ``aligned`` (a stored result with a column links).

    A pair's count is how many links of all texts hold it. count_sum adds up the counts of a text's
    links; n_best is how many of them have the highest count that their second token has anywhere.
    Columns of the same names are replaced, and links is dropped.

    Of two tokens that end together one ends with the other. So a token has at most as many shorter
    partners as bytes, and the pairs are bounded by the size of the two vocabularies, whatever the
    input: their counts can be sent to every task.
    """
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    counted = pairs.toArrow().sort_by("link")
    known, counts = (counted.column(c).to_numpy() for c in ("link", "n"))
    second, place = np.unique(known & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(second), np.int64)
    np.maximum.at(highest, place, counts)
    best = counts == highest[place]

    rest = [c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # a worker that aligned texts before doesn't need its tokenizers here
        for part in parts:
            links = part.column("links")
            sums = link_sums(links, known, [best, counts])
            scored = [links.value_lengths().cast(pa.int64()), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays([*map(part.column, rest), *scored], [*rest, "n_links", "n_best", "count_sum"])

    schema = StructType([aligned.schema[c] for c in rest])
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")
    return aligned.select(*rest, "links").mapInArrow(score, schema)
