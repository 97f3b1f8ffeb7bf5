"""Corpus jobs over a folder of Parquet tables: each reads whole tables and returns a DataFrame.

The tables are documents (doc_id, text, lang), labels (doc_id, quality), pages (page_id, url, html),
benchmark (item_id, text) and embeddings (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    credentials, decontamination, html_text, language, licenses, line_dedup, quality_model, quality_rules, sampling, simhash,
    token_alignment, warc, whitening,
)
from carelake.llm.texts import id_remainder
from carelake.plans.scratch import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash over three-word shingles, at most 2 bits apart."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of secrets of each basic kind, their digest, and the spans of all kinds."""
    found = credentials.find_secrets(table(spark, folder, "documents"))
    base = F.filter("found", lambda x: ~x.linked)
    count = lambda kind: F.size(F.filter("found", lambda x: (x.kind == kind) & ~x.linked)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(text(base).cast("binary"), 256).alias("base_sha256"), text(F.col("found")).alias("spans"))


def lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines, those dropped because an earlier document has them, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of them."""
    documents = table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = language.fit(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for each document."""
    return quality_rules.apply_rules(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned without the labels of a fifth of them."""
    documents = table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = quality_model.fit(documents, table(spark, folder, "labels"), training=~held_out)
    return quality_model.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_main_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives in the shared checkpoint folder and list what they hold."""
    path = fresh_dir(spark, "warc")
    warc.write_archive(table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with up to a fifth of its words edited."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of each document into SentencePiece pieces."""
    return sampling.sample_segmentations(table(spark, folder, "documents"), piece_model(), k=2)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or whose notices it holds, with the places of the phrases that name them."""
    found = licenses.find_notices(table(spark, folder, "documents"))
    phrases = F.filter("places", lambda x: x.notice < len(licenses.PHRASES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places.getField("label"))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases.getField("start")).alias("first_word"), F.array_max(phrases.getField("start")).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.col("places.share")), F.lit(0.0)).alias("score"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in each document, with a digest of the groups."""
    byte_level = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = token_alignment.align(table(spark, folder, "documents"), byte_level, Path(piece_model()).read_bytes(), groups=digest)
    size = (F.octet_length("links") / 8).cast("long")
    rows = aligned.select("_row", "doc_id", "n_a", "n_b", size.alias("n_groups"), size.alias("n_links"), F.col("groups").alias("groups_sha256"))
    return rows.join(token_alignment.count_links(aligned), "_row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings along their up to 16 strongest components, scaled to variance 1; one row per vector and component."""
    vectors = whitening.whole_numbers(table(spark, folder, "embeddings"))
    model = whitening.fit(vectors)
    shares = F.array(*[F.lit(float(x)) for x in (model.explained if model else [])]).cast("array<double>")
    return whitening.whiten(vectors, model).select(
        "vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("i", "whitened")
    ).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("i")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))
