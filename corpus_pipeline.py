"""Turns a table of raw documents into sampled token sequences for training a language model.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept; its result is
written to the shared checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import decontamination, language, line_dedup, sampling, simhash
from carelake.llm.jobs import piece_model, table
from carelake.llm.texts import saved


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, as ids may be null or repeated. It is stored, so that it stays the same."""
    return saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a letter."""
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = numbered(docs)  # only the numbers of the rejected rows come back from the classifier
    rejected = language.identify(rows, model, "_row").where(F.col("lang_pred") == language.UNKNOWN).select("_row")
    return rows.join(rejected, "_row", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that a document with a smaller id has; n_chars follows the text."""
    kept = line_dedup.drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id."""
    rows = numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")  # rows without an id come last
    groups = simhash.near_duplicate_groups(rows.select(key.alias("_key"), "text"), "_key", shingle_words=3, max_bits=2)
    first = groups.where("_key = component_id").select("_key._row")
    # There are nearly as many first rows as documents: too many to broadcast.
    return rows.join(first.hint("merge"), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = numbered(docs)
    found = decontamination.find_contamination(rows, table(spark, folder, "benchmark"), "_row").select("_row").distinct()
    return rows.join(found, "_row", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of each document into SentencePiece pieces."""
    return sampling.sample_segmentations(docs, piece_model(), k=2)


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("segmentation", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
