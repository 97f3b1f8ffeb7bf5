"""Corrections that a first-version-wins store has missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

C = F.col


def missed_corrections(candidates: DataFrame, key: str, order_col: str = "record_seq") -> DataFrame:
    """Ids whose latest version differs from the first one, which the store keeps.

    Returns record_id, stored_seq, latest_seq, versions and changed_columns, the names of the differing
    columns in the order of ``candidates``. Two NULLs are equal; numbers are compared by value.

    Ids sent more than once are found from the id and arrival columns alone. Only their first and latest rows
    are then fetched, by id and arrival, so that the copies of one id don't meet in one task.
    """
    seqs = candidates.where(C(key).isNotNull()).groupBy(C(key).alias("record_id")).agg(
        F.min(order_col).alias("stored_seq"), F.max(order_col).alias("latest_seq"), F.count(F.lit(1)).alias("versions"),
    ).where(C("stored_seq") < C("latest_seq"))
    wanted = seqs.select("*", F.explode(F.array("stored_seq", "latest_seq")).alias("_seq"))
    columns = [c for c in candidates.columns if c != order_col]
    rows = candidates.select(C(key).alias("record_id"), C(order_col).alias("_seq"), F.struct(*columns).alias("_row"))
    pairs = wanted.join(rows, ["record_id", "_seq"]).groupBy("record_id", "stored_seq", "latest_seq", "versions").agg(
        F.min_by("_row", "_seq").alias("_old"), F.max_by("_row", "_seq").alias("_new"))
    changed = F.concat_ws(",", *[F.when(~C(f"_old.{c}").eqNullSafe(C(f"_new.{c}")), F.lit(c)) for c in columns])
    return pairs.select("record_id", "stored_seq", "latest_seq", "versions", changed.alias("changed_columns")).where(
        C("changed_columns") != "")
