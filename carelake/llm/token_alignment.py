"""Which tokens of one tokenizer stand for which tokens of another, text by text and over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end, the texts' tokens fall apart into groups; the two
tokens that end there are linked. How often two ids are linked in the corpus tells how well one stands for the other.

A very long text is cut into byte ranges that different tasks take. The tokens that end in a range make a fragment:
those up to the first common end belong to a group that is open to the left, those after the last to one that is
open to the right, and between them lie closed groups. Two neighbours make a longer fragment, in any order of
joining, so a tree of joins gives the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm.texts import map_texts, rows_at_once, saved

# No token of either kind crosses a place before a single space, and tokens on each side don't depend on the other.
WORD_START = re.compile(rb"(?<=[!-~]) (?=[!-~])")
FRAGMENTS_JOINED = 16  # by one task, in one step of the tree
TEXT_BYTES = 1 << 20  # encoded at once
BATCH_ROWS = 256  # that a Python worker gets at a time; ids and groups take several times the memory of their texts
GROUPED = "n_a long, n_b long, groups string, links binary"
# How byte-level BPE splits a text before it merges bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The faster of two encoders needs time by the square of a part's length, so texts with very long parts go to the other.
LONG_PART = re.compile(rb"[^ ]{5000}|\s{5000}")
FRAGMENT = "whole boolean, a array<int>, b array<int>, a_cuts array<int>, b_cuts array<int>"


class Tokenizers:
    """A byte-level BPE tokenizer (a) and a SentencePiece BPE model (b), with the bytes of all their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.byte_level = byte_level
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        # Byte-level vocabularies write printable bytes as themselves and the rest as the characters from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [x for x in range(256) if x not in printable]
        byte = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(rest)}
        described = json.loads(byte_level)
        merged, added = described["model"]["vocab"], {x["content"]: x["id"] for x in described.get("added_tokens") or []}
        self.a_bytes = [b""] * (max([*merged.values(), *added.values()]) + 1)
        for token, i in (added | merged).items():
            self.a_bytes[i] = bytes(byte[c] for c in token)
        # Ids follow the order of merges, which is all that the faster encoder needs to know.
        self.fast_a = tiktoken.Encoding("byte-level", pat_str=PARTS, mergeable_ranks={self.a_bytes[i]: i for i in merged.values()}, special_tokens={})
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = np.array([*map(len, self.a_bytes)]), np.array([*map(len, self.b_bytes)])

    @cached_property
    def a(self) -> Tokenizer:
        """The slower encoder, which few texts need: it takes memory in each worker that loads it."""
        loaded = Tokenizer.from_str(self.byte_level)
        loaded.encode_special_tokens = True
        return loaded

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[bytes]) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """For texts that begin with a space: whether both tokenizers keep their bytes, and the ids of each."""
        decoded = [t.decode() for t in texts]
        b = self.b.encode([t[1:] for t in decoded], num_threads=1)  # it adds the space
        for text, part, y in zip(texts, decoded, b):
            x = self.a.encode(part, add_special_tokens=False).ids if LONG_PART.search(text) else self.fast_a.encode_ordinary(part)
            same = b"".join([self.a_bytes[i] for i in x]) == text == b"".join([self.b_bytes[i] for i in y])
            yield same, np.array(x, np.int32), np.array(y, np.int32)


@lru_cache(maxsize=2)
def tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    """Loaded once by each Python worker."""
    return Tokenizers(byte_level, pieces)


@dataclass
class Fragment:
    """Tokens that end in a byte range. The cuts count the tokens of each kind up to every common end."""

    whole: bool  # False if a tokenizer changed the bytes
    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray

    @staticmethod
    def join(parts: list[Fragment]) -> Fragment:
        """The fragment of neighbouring ranges: what is open between two of them closes at the next cut."""
        a_start = np.cumsum([0] + [len(p.a) for p in parts])
        b_start = np.cumsum([0] + [len(p.b) for p in parts])
        return Fragment(
            all(p.whole for p in parts), np.concatenate([p.a for p in parts]), np.concatenate([p.b for p in parts]),
            *(np.concatenate([cuts + start for cuts, start in zip(of_parts, starts)]).astype(np.int32)
              for of_parts, starts in (([p.a_cuts for p in parts], a_start), ([p.b_cuts for p in parts], b_start))))


def fragments(known: Tokenizers, texts: list[bytes], starts: list[int], ends: list[int]) -> Iterator[Fragment]:
    """The tokens of each text that end after its start and up to its end, in bytes."""
    for (whole, a, b), start, end in zip(known.encode(texts), starts, ends):
        a_ends, b_ends = np.cumsum(known.a_sizes[a]), np.cumsum(known.b_sizes[b])
        a_from, a_to = np.searchsorted(a_ends, [start, end], "right")
        b_from, b_to = np.searchsorted(b_ends, [start, end], "right")
        a_ends, b_ends = a_ends[a_from:a_to], b_ends[b_from:b_to]
        common = np.intersect1d(a_ends, b_ends, assume_unique=True) if whole else a_ends[:0]
        cuts = (np.searchsorted(x, common, "right").astype(np.int32) for x in (a_ends, b_ends))
        yield Fragment(whole, a[a_from:a_to], b[b_from:b_to], *cuts)


def byte_ranges(text: bytes, size: int) -> Iterator[tuple[int, int, bytes]]:
    """Cut a text into ranges of about size bytes: (start, end, surroundings), both counted within the surroundings.

    A range ends in the middle of a word. Its surroundings reach from the beginning of the word in which it starts
    to the end of the one in which it ends, so both tokenizers cut them as they cut the whole text. Without a
    place to begin a word, or in a very long word, the range goes on.
    """
    begin = start = 0
    while True:
        first = WORD_START.search(text, begin + size)
        second = first and WORD_START.search(text, first.end())
        while second and second.start() - first.start() > size // 8:
            first, second = second, WORD_START.search(text, second.end())
        if not second:
            yield start - begin, len(text) - begin, text[begin:]
            return
        middle = (first.start() + second.start()) // 2
        yield start - begin, middle - begin, text[begin : second.start()]
        begin, start = first.start(), middle


def arrays(parts: list[Fragment]) -> list[pa.Array]:
    lists = lambda name: pa.array([getattr(p, name) for p in parts], pa.list_(pa.int32()))
    return [pa.array([p.whole for p in parts], pa.bool_()), *map(lists, ("a", "b", "a_cuts", "b_cuts"))]


def from_table(table: pa.Table) -> list[Fragment]:
    columns = [table[c].combine_chunks() for c in ("a", "b", "a_cuts", "b_cuts")]
    return [Fragment(w, *(c[i].values.to_numpy() for c in columns)) for i, w in enumerate(table["whole"].to_pylist())]


def packed(links: np.ndarray) -> bytes:
    """Links as bytes, 8 for each: in ascending order, each less the one before it, first the lowest bytes of all, then the next.

    Counting needs no order, and links of one text differ little once sorted. So most bytes are zero and take no room once compressed.
    """
    return np.diff(np.sort(links), prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The links of all rows in one array, ascending in each row, and the number of each row."""
    rows = [np.cumsum(np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.int64)) for x in column.to_pylist()]
    return np.concatenate([np.zeros(0, np.int64), *rows]), np.array([len(x) for x in rows], np.int64)


def grouped(parts: list[Fragment]) -> list[pa.Array]:
    """For whole texts: n_a, n_b, groups and links."""
    found = [p if p.whole and len(p.a_cuts) else Fragment(False, *[np.zeros(0, np.int32)] * 4) for p in parts]
    every = Fragment.join(found)  # a text ends with a cut, so texts don't run into one another
    rows = np.cumsum([0] + [len(p.a_cuts) for p in found])
    links = every.a[every.a_cuts - 1].astype(np.int64) << 32 | every.b[every.b_cuts - 1]
    return [pa.array([len(p.a) for p in found], pa.int64()), pa.array([len(p.b) for p in found], pa.int64()),
            pa.array(written(every, rows), pa.string()), pa.array([packed(links[s:e]) for s, e in zip(rows[:-1], rows[1:])], pa.binary())]


def written(fragment: Fragment, rows: np.ndarray) -> list[str]:
    """The groups of each row as text; rows are the numbers of groups before each row and at the end."""
    sizes = np.column_stack([np.diff(fragment.a_cuts, prepend=0), np.diff(fragment.b_cuts, prepend=0)]).ravel()
    ends = np.cumsum(sizes)  # of each side of each group, in the order in which they are written
    ids, sign = np.empty(sizes.sum(), np.int32), np.zeros(sizes.sum(), np.int8)
    side = np.repeat(np.arange(len(sizes)) % 2, sizes)
    ids[side == 0], ids[side == 1] = fragment.a, fragment.b
    sign[ends[::2] - 1], sign[ends[1::2] - 1] = 1, 2
    pieces = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";"]).take(pa.array(sign)), "")
    text = pieces.buffers()[2].to_pybytes() if len(pieces) else b""
    at = np.append(0, np.cumsum(pc.binary_length(pieces).to_numpy()))[np.append(0, ends[1::2])][rows]
    return [text[s : max(s, e - 1)].decode() for s, e in zip(at[:-1], at[1:])]


def long_text_fragments(documents: DataFrame, byte_level: str, pieces: bytes, range_bytes: int) -> DataFrame:
    """One fragment for each of (_row, _id, text), put together from byte ranges that all tasks share."""
    def cut(texts: list[str]) -> list[list]:
        return [[[{"no": i, "start": s, "end": e, "text": t} for i, (s, e, t) in enumerate(byte_ranges(b" " + x.encode(), range_bytes))] for x in texts]]

    cuts = map_texts(documents, cut, "ranges array<struct<no int, start int, end int, text binary>>")
    ranges = cuts.select("_row", "_id", F.inline("ranges")).repartition("_row", "no")

    def align(starts: list[int], ends: list[int], texts: list[bytes]) -> list[pa.Array]:
        return arrays(list(fragments(tokenizers(byte_level, pieces), texts, starts, ends)))

    parts = saved(map_texts(ranges, align, FRAGMENT, inputs=3, max_bytes=TEXT_BYTES), "text-fragments")
    schema = parts.schema

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("no")
        head = table.slice(0, 1).select(["_row", "_id"]).columns
        number = pa.array([table["no"][0].as_py() // FRAGMENTS_JOINED], pa.int32())
        return pa.Table.from_arrays([*head, number, *arrays([Fragment.join(from_table(table))])], names=schema.names)

    most = parts.agg(F.max("no")).first()[0] or 0
    while most:
        parts = parts.groupBy("_row", F.floor(F.col("no") / FRAGMENTS_JOINED).alias("_up")).applyInArrow(join, schema)
        most //= FRAGMENTS_JOINED
    return parts.drop("no")


def align(
    documents: DataFrame, byte_level: str, pieces: bytes, id_column: str = "doc_id", text_column: str = "text", range_bytes: int = 1 << 17,
    groups: Column | None = None,
) -> DataFrame:
    """Per document: its id, n_a, n_b and groups, the ids of both tokenizers between common ends.

    Groups are written as ``a1,a2|b1;a3|b2,b3``: those of a, then those of b that stand for them.
    byte_level is the JSON of a byte-level BPE tokenizer and gets the text with a space before it; pieces is a
    SentencePiece BPE model, which adds that space itself. A null or empty text, and one whose bytes a tokenizer
    changes, has no tokens. Every row gives one, repeated ones too; other columns are not carried. The result is
    stored. It also has _row, a number for each row, and links, the pairs of ids that end together, as a * 2**32 + b
    in 8 bytes each (see packed).
    Written groups take more room than their texts. Whoever needs only something made from them, such as a digest, gives
    it as groups, an expression over the column groups, which is then stored in its place.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("_row"), F.col(id_column).alias("_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    long = F.octet_length("text") > range_bytes

    def encode(texts: list[str]) -> list[pa.Array]:
        known = tokenizers(byte_level, pieces)
        data = [b" " + t.encode() for t in texts]
        return grouped(list(fragments(known, data, [0] * len(data), [*map(len, data)])))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                columns = grouped(from_table(pa.Table.from_batches([row])))
                yield pa.RecordBatch.from_arrays([row.column(0), row.column(1), *columns], names=["_row", "_id", "n_a", "n_b", "groups", "links"])

    id_type = rows.schema["_id"].dataType.simpleString()
    short = map_texts(rows.where(~long), encode, GROUPED, max_bytes=TEXT_BYTES)
    rest = long_text_fragments(rows.where(long), byte_level, pieces, range_bytes).mapInArrow(group, f"_row long, _id {id_type}, {GROUPED}")
    with rows_at_once(documents.sparkSession, BATCH_ROWS):
        aligned = short.unionByName(rest).withColumnRenamed("_id", id_column)
        return saved(aligned if groups is None else aligned.withColumn("groups", groups), "aligned-tokens", "zstd")


def count_links(aligned: DataFrame, block_rows: int = 1024, long_row: int = 20_000) -> DataFrame:
    """Per row of align(): _row, count_sum and n_best.

    A pair's count is the number of links in the whole corpus that join its two ids. count_sum adds up the counts of
    a row's links; n_best is the number of its links whose count is the highest of all pairs with the same b.
    Links are counted in blocks of rows, where a row with more than long_row links is a block of its own, and a block
    gets back only the counts of the pairs it has. So neither the table of all pairs nor all links of a frequent pair
    meet in one task.
    """
    block = F.when(F.octet_length("links") > 8 * long_row, -1 - F.col("_row")).otherwise(F.floor(F.col("_row") / block_rows))
    blocks = aligned.select(block.alias("block"), "_row", "links")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, sizes = unpacked(batch.column(1))
            owner = np.repeat(batch.column(0).to_numpy(), sizes)
            order = np.lexsort((link, owner))
            owner, link = owner[order], link[order]
            first = np.flatnonzero(np.append(len(link) > 0, (np.diff(owner) != 0) | (np.diff(link) != 0)))
            n = np.diff(np.append(first, len(link)))
            yield pa.RecordBatch.from_arrays([pa.array(owner[first]), pa.array(link[first]), pa.array(n)], names=["block", "pair", "n"])

    with rows_at_once(aligned.sparkSession, 4 * block_rows):
        held = saved(blocks.drop("_row").mapInArrow(pairs, "block long, pair long, n long"), "linked-pairs", "zstd")
    totals = held.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND(2**32 - 1))
    best = totals.groupBy("b").agg(F.max("n").alias("most"))
    counts = totals.join(best, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    wanted = held.select("block", "pair").distinct().join(counts, "pair")

    def look_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        links, sizes = unpacked(rows["links"])
        at = np.searchsorted(known["pair"].to_numpy(), links)
        ends = np.append(0, np.cumsum(sizes))
        n, is_best = (np.append(0, np.cumsum(known[c].to_numpy().astype(np.int64)[at])) for c in ("n", "best"))
        return pa.table({"_row": rows["_row"], "count_sum": np.diff(n[ends]), "n_best": np.diff(is_best[ends])})

    return blocks.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(look_up, "_row long, count_sum long, n_best long")
