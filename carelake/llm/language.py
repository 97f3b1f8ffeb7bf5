"""Language identification with a string kernel.

Two texts are alike if they share many short byte sequences. The blended-spectrum presence kernel
counts the distinct 1-, 2- and 3-grams that both have, each order with its weight, divided by the
norms. Kernel ridge regression on a Nystrom approximation, one against the rest per language, learns
from a bounded sample; landmarks are part of it. The kernel is linear in presence vectors, so the
landmarks and coefficients fold into one matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.texts import map_texts, saved

#: Bits of the hashed 2- and 3-gram numbers, and the weight of each order.
BITS = (13, 15)
WEIGHTS = (0.5, 1.0, 2.0)
ORDERS = (256, 1 << BITS[0], 1 << BITS[1])
DIMENSIONS = sum(ORDERS)
SCALE = np.repeat(np.sqrt(WEIGHTS), ORDERS).astype(np.float32)
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """A row per text with 1 for each n-gram of its lower-case UTF-8 form."""
    rows = np.zeros((len(texts), DIMENSIONS), np.uint8)
    for row, text in zip(rows, texts):
        one = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
        row[one] = 1
        if len(one) > 1:
            two = (one[:-1] << np.uint32(8)) | one[1:]
            row[ORDERS[0] + ((two * np.uint32(2654435761)) >> np.uint32(32 - BITS[0]))] = 1
            three = (two[:-1] << np.uint32(8)) | one[2:]
            row[ORDERS[0] + ORDERS[1] + ((three * np.uint32(2246822519)) >> np.uint32(32 - BITS[1]))] = 1
    return rows


def unit(rows: np.ndarray) -> np.ndarray:
    """Weighted presence vectors of length 1: their products are the kernel."""
    scaled = rows * SCALE
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a column of presence weights per language

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; `und` and 0 without a letter."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, x in enumerate(texts) if x and any(map(str.isalpha, x))] if self.languages else []
        for at in range(0, len(known), 128):
            part = known[at : at + 128]
            margins = unit(presence([texts[i] for i in part])) @ self.weights
            best = margins.argmax(axis=1)
            for i, k, m in zip(part, best, margins[np.arange(len(part)), best]):
                names[i], scores[i] = self.languages[k], float(np.clip((m + 1) / 2, 0, 1))
        return names, scores


def fit(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
    training: Column | None = None, per_language: int = 400, landmarks: int = 400, ridge: float = 1e-3,
) -> LanguageModel:
    """Learn from up to per_language documents of each language, taken by a hash of their id.

    training limits the rows to learn from. Rows without an id, a language or a letter are not used.
    Only presence bits (5 kB a document) reach the driver.
    """
    labelled = documents.select(
        F.col(id_column).alias("id"), F.col(language_column).alias("language")
    ).where(F.col(id_column).isNotNull() & F.col(language_column).isNotNull())
    if training is not None:
        labelled = labelled.where(training)
    # The first of each group of partitions, then the first of those: a language's rows never meet in one task.
    chosen = labelled.withColumn("part", F.spark_partition_id() % 16)
    for group in (["language", "part"], ["language"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id")
        chosen = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    chosen = saved(chosen, "language-sample")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        chosen.select("id", "language").distinct(), "id").select("id", "language", "text").where(F.col("text").rlike(r"\p{L}"))

    def packed(batch: list) -> list:
        return [[np.packbits(presence([x])[0]).tobytes() for x in batch]]

    sample = sorted(map(tuple, map_texts(texts, packed, "bits binary").collect()))
    languages = sorted({x[1] for x in sample})
    if not sample:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32))

    def rows(chosen: list[tuple]) -> np.ndarray:
        return unit(np.stack([np.unpackbits(np.frombuffer(x[2], np.uint8), count=DIMENSIONS) for x in chosen]))

    wanted = np.where(np.array([x[1] for x in sample])[:, None] == np.array(languages), 1.0, -1.0)
    picked = rows([sample[i] for i in np.random.default_rng(0).permutation(len(sample))[:landmarks]])
    # Unpacked in blocks, the sample takes little of the driver's memory.
    between = np.concatenate([rows(sample[i : i + 128]) @ picked.T for i in range(0, len(sample), 128)]).astype(np.float64)
    among = (picked @ picked.T).astype(np.float64)
    system = between.T @ between + len(sample) * ridge * among + 1e-6 * np.eye(len(picked))
    return LanguageModel(languages, (picked.T @ np.linalg.solve(system, between.T @ wanted)).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, lang_pred and score.

    A text that is null or has no letter gets `und` with score 0, and so does every text if nothing
    was learned. Other columns are ignored.
    """
    return map_texts(
        documents.select(F.col(id_column), F.col(text_column)), lambda texts: list(model.predict(texts)),
        "lang_pred string, score double")
