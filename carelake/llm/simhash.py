"""Near-duplicate groups by SimHash fingerprints.

A fingerprint summarises a text's word shingles in 64 bits; texts whose fingerprints differ in few
bits are near copies. Fingerprints are compared through a coarser embedding: the number of set bits
in each of 16 segments. The Manhattan distance of two such count vectors never exceeds the number of
differing bits, so vectors further apart than the limit need no comparison. On the integer grid, two
vectors are within distance 2r exactly if the balls of radius r around them share a cell, which turns
the range join into an equality join on cells.

Joins are hinted as merge joins: tables of numbers compress so well that Spark, which goes by their compressed size,
would otherwise send millions of rows through the driver to every task.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carelake.llm.components import connected_components
from carelake.llm.texts import map_texts, saved

SEGMENTS = 16
WIDTH = 64 // SEGMENTS
#: Members up to which a cell's fingerprints are compared in pairs; larger cells take the exact route by bit.
SMALL_CELL = 8


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number.

    A-Z are lower-cased and words are split at ASCII white space. Shingles are runs of shingle_words
    words, repeats included; a shorter text is one shingle, and a text without words (or null) has
    fingerprint 0. A bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42).
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    # Rows of bits are summed in bytes, 255 at a time, which cannot overflow.
    hashes = np.zeros(-(-n // 255) * 255, "<u8")
    hashes[:n] = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8", n)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
    counts = bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle_words: int = 3) -> DataFrame:
    """One row (id, fingerprint) per document; the fingerprint is kept as a signed long."""
    def run(texts):
        found = np.array([fingerprint(x, shingle_words) for x in texts], np.uint64)
        return [found.view(np.int64)]

    return map_texts(
        documents.select(F.col(id_column), F.col(text_column).cast("binary")), run, "fingerprint bigint"
    )


def grid_cells(prints: np.ndarray, radius: int) -> np.ndarray:
    """A row per fingerprint with the grid cells within the radius of its segment counts; -1 fills gaps."""
    steps = (WIDTH + 1) ** np.arange(SEGMENTS, dtype=np.int64)
    segments = (prints[:, None] >> np.arange(0, 64, WIDTH, dtype=np.uint64)) & np.uint64((1 << WIDTH) - 1)
    cells = (np.bitwise_count(segments).astype(np.int64) @ steps)[:, None]
    for _ in range(radius):
        digits = cells[:, :, None] // steps % (WIDTH + 1)
        lower = np.where((digits > 0) & (cells >= 0)[:, :, None], cells[:, :, None] - steps, -1)
        upper = np.where((digits < WIDTH) & (cells >= 0)[:, :, None], cells[:, :, None] + steps, -1)
        cells = np.concatenate([cells, lower.reshape(len(prints), -1), upper.reshape(len(prints), -1)], axis=1)
    return cells


def numbers_near(prints: np.ndarray, radius: int) -> np.ndarray:
    """A row per fingerprint with all numbers that differ from it in at most radius bits."""
    found = prints[:, None]
    for _ in range(radius):
        flipped = found[:, :, None] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
        found = np.concatenate([found, flipped.reshape(len(prints), -1)], axis=1)
    return found.view(np.int64)


def _expand(distinct: DataFrame, near: Callable[[np.ndarray, int], np.ndarray], radius: int) -> DataFrame:
    """(fingerprint, key) for each number that near gives for a fingerprint."""
    def run(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(prints), 4_096):
                part = prints[at : at + 4_096]
                keys = near(part.view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part, keys.shape[1])), pa.array(keys.ravel())], ["fingerprint", "key"])

    found = distinct.select("fingerprint").mapInArrow(run, "fingerprint bigint, key bigint")
    return found.distinct() if radius > 1 else found


def _links_by_bit(crowded: DataFrame, radius: int) -> DataFrame:
    """Links among fingerprints of crowded cells, without comparing pairs.

    Every number within radius bits of two fingerprints proves that they differ in at most 2 * radius
    bits, and all that do share such a number. So the members of each number are linked to its smallest.
    """
    members = _expand(crowded, numbers_near, radius).groupBy("key").agg(
        F.min("fingerprint").alias("b"), F.collect_set("fingerprint").alias("all"))
    return members.where(F.size("all") > 1).select(F.explode("all").alias("a"), "b").where("a != b").distinct()


def link_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join every two of the distinct fingerprints with at most max_bits differing bits.

    Two such fingerprints are linked directly or through others that are as close; max_bits must be even.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    cells = _expand(distinct, grid_cells, max_bits // 2).where("key >= 0")
    sizes = cells.groupBy("key").count().where("count > 1")
    shared = saved(cells.join(sizes.hint("merge"), "key"), "fingerprint-cells")
    small = shared.where(F.col("count") <= SMALL_CELL)
    left, right = (small.select("key", F.col("fingerprint").alias(x)) for x in "ab")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = left.join(right.hint("merge"), "key").where((F.col("a") < F.col("b")) & close).select("a", "b")
    crowded = shared.where(F.col("count") > SMALL_CELL).select("fingerprint").distinct()
    return pairs.unionByName(_links_by_bit(crowded, max_bits // 2))


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = 3, max_bits: int = 2,
) -> DataFrame:
    """One row per document: its id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id that the document reaches over links of at most max_bits
    differing bits. Texts that are null or have no words share fingerprint 0 and are linked like any
    others. Rows with a null id take part but never name a group; a group of such rows alone has a
    null component_id. Repeated rows each get their row. Other columns are ignored.
    """
    prints = saved(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    roots = connected_components(link_fingerprints(firsts.select("fingerprint"), max_bits))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(
        F.col(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
