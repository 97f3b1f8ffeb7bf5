"""First-version-wins deduplication and the new-rows anti-join.

The store keeps, per id, the earliest version in arrival order and never replaces it; rows without an id are never
deduplicated. A load decides this from ids and arrival order alone: few columns are read, counted before the shuffle
and sorted nowhere. Only ids that came more than once or are stored already (the contested ones) matter to the rows
themselves. Where those are few, every task gets them and no row is moved; otherwise rows meet them by id.

Stored ids are read by every load, but only those that may be in the new batch are shuffled. The batch's ids set bits
in a table of bitmaps, whose size is bounded; a stored id whose bit is not set is not in the batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carelake.plans.scratch import saved

C = F.col
BITMAP_BITS = 32_768  # of one bitmap_construct_agg
MAX_BITMAPS = 32_768  # 128 MB; more ids than these can tell apart let more stored ids through
BITS_PER_ID = 16
MAX_BROADCAST_IDS = 500_000


class Arrivals(NamedTuple):
    """The rows that a load adds, and the number of rows that arrived."""

    rows: DataFrame
    arrived: int


def arrivals_by_id(candidates: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Per id (NULL included): ``first``, its earliest arrival, and ``copies``, its number of rows."""
    first = C(order[0]) if len(order) == 1 else F.struct(*order)
    return candidates.groupBy(key).agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"))


def _bit(key: str, bitmaps: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bitmaps * BITMAP_BITS))


def possibly_among(stored_keys: DataFrame, ids: DataFrame, key: str, n_ids: int) -> DataFrame:
    """The stored ids without nearly all that are not among ``ids``; none that is among them is lost. Needs no shuffle of the stored ids."""
    bitmaps = max(1, min(MAX_BITMAPS, n_ids * BITS_PER_ID // BITMAP_BITS))
    bit = _bit(key, bitmaps)
    block, place = F.floor(bit / BITMAP_BITS).alias("_block"), (bit % BITMAP_BITS).alias("_place")
    table = ids.where(C(key).isNotNull()).select(block, place).groupBy("_block").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(C("_place") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    known = stored_keys.where(C(key).isNotNull()).select(key, block, place).join(F.broadcast(table), "_block")
    return known.where(F.bit_get(byte, (C("_place") % 8).cast("int")) == 1).select(key)


def first_arrivals(
    candidates: DataFrame,
    key: str,
    order: Sequence[str],
    stored_keys: DataFrame | None = None,
    keep_null_keys: bool = True,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> Arrivals:
    """Rows of ``candidates`` a first-wins load would add to a store, and how many rows there were.

    ``order`` names the arrival-order columns (earliest first), which no two rows share. ``stored_keys``
    is a one-column DataFrame of ids already stored (column named ``key``); their ids are rejected. Rows
    with a NULL ``key`` are all kept unless ``keep_null_keys`` is False. Columns stay as they are. The
    ids are looked through at once; the rows are read when the result is used.
    """
    seen, held = Observation(), Observation()  # counted while the ids are written
    ids = arrivals_by_id(candidates, key, order).observe(seen, F.count(F.lit(1)).alias("ids"), F.sum("copies").alias("rows"))
    if stored_keys is None:
        contested = ids.withColumn("stored", F.lit(False))
    else:
        ids = saved(ids, "arrivals")
        stored = possibly_among(stored_keys, ids, key, seen.get.get("ids") or 0).distinct().withColumn("stored", F.lit(True))
        contested = ids.join(stored, key, "left").withColumn("stored", C("stored").isNotNull())
    contested = contested.where(C(key).isNotNull() & ((C("copies") > 1) | C("stored")))
    contested = saved(contested.select(C(key).alias("_id"), C("first").alias("_first"), "stored").observe(held, F.count(F.lit(1)).alias("ids")), "contested-ids")
    if (held.get.get("ids") or 0) <= max_broadcast_ids:
        contested = F.broadcast(contested)
    arrival = C(order[0]) if len(order) == 1 else F.struct(*order)
    new = C("_id").isNull() | (~C("stored") & (arrival == C("_first")))
    source = candidates if keep_null_keys else candidates.where(C(key).isNotNull())
    return Arrivals(source.join(contested, C(key) == C("_id"), "left").where(new).select(candidates.columns), seen.get.get("rows") or 0)


def first_versions(candidates: DataFrame, key: str, order_col: str = "record_seq") -> DataFrame:
    """Per non-NULL id: the earliest arrival and the number of copies.

    Columns: ``record_id``, ``record_seq`` (smallest ``order_col``), ``copies``.
    """
    return arrivals_by_id(candidates.where(C(key).isNotNull()), key, (order_col,)).select(
        C(key).alias("record_id"), C("first").alias("record_seq"), "copies")


def new_rows(batch: DataFrame, stored_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose id is NULL or not among ``stored_keys``; repeats kept.

    NULL ids never match. The NULL-id rows skip the shuffle entirely; the rest
    are anti-joined on the id against the distinct stored ids (AQE splits a
    skewed id partition of the batch side).
    """
    k = C(key)
    stored = stored_keys.where(k.isNotNull()).select(key).distinct()
    keyed = batch.where(k.isNotNull()).join(stored, on=key, how="left_anti")
    return keyed.unionByName(batch.where(k.isNull()))
