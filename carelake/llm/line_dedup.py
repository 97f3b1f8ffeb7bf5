"""Removal of lines that many documents share, with DataFrame functions alone."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.texts import saved

WHITE_SPACE = " \t\n\x0b\f\r"
#: A line is common if it makes up more than one in so many of all shared lines, so at most this many are.
COMMON = 10_000


def line_key(line):
    """A line as it is compared: ASCII white space stripped at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    min_chars: int = 10, min_documents: int = 2,
) -> DataFrame:
    """Documents with shared lines removed: all columns, the text cut, plus n_lines and n_dropped.

    A line whose key has at least min_chars characters and occurs in at least min_documents documents
    stays only in the document with the smallest id that holds it (there, every repeat stays). The
    other lines keep their order and are joined by line breaks. A null or empty text is one empty line.
    Rows with a null id are returned unchanged and count for no line; rows that repeat an id count as
    one document.

    Columns of the input named n_lines or n_dropped are replaced.

    Only 128-bit hashes of lines are shuffled to count documents; texts are moved once, to meet the
    positions of the lines they lose. Common lines, 10,000 at most, are broadcast and their places are
    spread over all tasks, so a line that a third of all documents hold costs no task more than others.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    row = [F.col(id_column).alias("_doc"), F.xxhash64(text).alias("_version")]
    lines = (
        documents.where(F.col(id_column).isNotNull())
        .select(*row, F.posexplode(F.split(text, "\n")).alias("_pos", "_line"))
        .select("_doc", "_version", "_pos", line_key(F.col("_line")).alias("_key"))
        .where(F.char_length("_key") >= min_chars)
        .select("_doc", "_version", "_pos", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2"))
    )
    shared = saved(
        lines.groupBy("_h1", "_h2", "_doc").agg(F.count("*").alias("_places"))
        .groupBy("_h1", "_h2").agg(F.count("*").alias("_n"), F.min("_doc").alias("_keeper"), F.sum("_places").alias("_places"))
        .where(F.col("_n") >= max(2, min_documents)).drop("_n"), "shared-lines")
    places = shared.agg(F.sum("_places")).first()[0] or 0
    common = shared.where(F.col("_places") > places / COMMON).select("_h1", "_h2", F.col("_keeper").alias("_common_keeper"))
    # Places of common lines have their answer here. They pass the next join under a hash of their own, which finds nothing.
    spread = F.when(F.col("_common_keeper").isNull(), F.col("_h1")).otherwise(F.xxhash64("_doc", "_pos"))
    dropped = (
        lines.join(F.broadcast(common), ["_h1", "_h2"], "left").withColumn("_h1", spread)
        .join(shared.select("_h1", "_h2", "_keeper"), ["_h1", "_h2"], "left")
        .where(F.col("_doc") != F.coalesce("_common_keeper", "_keeper"))
        .groupBy("_doc", "_version").agg(F.collect_set("_pos").alias("_dropped"))
    )
    own = F.coalesce(F.col(f"d.{text_column}"), F.lit(""))
    found = documents.alias("d").join(
        dropped.alias("x"),
        (F.col(f"d.{id_column}") == F.col("x._doc")) & (F.xxhash64(own) == F.col("x._version")), "left")
    parts = F.split(own, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("x._dropped"))
    shorter = F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    columns = [
        F.when(F.col("x._dropped").isNull(), F.col(f"d.{c}")).otherwise(shorter).alias(c) if c == text_column else F.col(f"d.{c}")
        for c in documents.columns if c not in ("n_lines", "n_dropped")
    ]
    return found.select(
        *columns, F.size(parts).cast("long").alias("n_lines"),
        F.when(F.col("x._dropped").isNull(), 0).otherwise(F.size("x._dropped")).cast("long").alias("n_dropped"))
