"""A quality score learned from trusted good texts and unlabelled ones.

Good texts are known, bad ones are not: unlabelled web text holds both. With the share of good texts
among it (the class prior), the risk of a classifier on bad texts is its risk on unlabelled text less
the part that good texts cause. That difference is kept from falling below zero, which stops a
flexible model from fitting it to its sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.texts import map_texts, saved

GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b" \t\r", b".,;:", b"!?", b"#*$%&", b"|<>", b"'\"()[]{}-/_=+\\@^~`",
)
FEATURES = len(GROUPS) + 8


def features(text: bytes) -> np.ndarray:
    """Shares of character kinds, and lengths, variety and repetition of words and lines."""
    n, words = max(1, len(text)), text.split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [x for x in text.split(b"\n") if x]
    w, k = max(1, len(words)), max(1, len(lines))
    return np.array([
        *(np.log1p(200 * counts[np.frombuffer(g, np.uint8)].sum() / n) for g in GROUPS),
        np.log1p(len(text)), np.log1p(len(words)), n / w if n / w < 20 else 20, len(set(words)) / w ** 0.9,
        sum(map(eq, words, words[1:])) / w, len(set(lines)) / k, np.log1p(n / k), counts[128:].sum() / n,
    ])


@dataclass
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]  # weights and biases of one hidden layer and the output

    def hidden(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        return scaled, np.tanh(scaled @ self.layers[0] + self.layers[1])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        margin = self.hidden(rows)[1] @ self.layers[2] + self.layers[3]
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def fit_rows(good: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 16, steps: int = 1500, rate: float = 0.01) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss by full-batch Adam steps."""
    chance = np.random.default_rng(0)
    model = QualityModel(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3, [
        chance.normal(0, 0.3, (good.shape[1], units)), np.zeros(units), chance.normal(0, 0.3, units), np.zeros(1)])
    rows = np.concatenate([good, unlabelled])
    split, moments = len(good), [(np.zeros_like(x), np.zeros_like(x)) for x in model.layers]
    for step in range(1, steps + 1):
        scaled, hidden = model.hidden(rows)
        p = 1 / (1 + np.exp(-np.clip(hidden @ model.layers[2] + model.layers[3], -40, 40)))
        loss_as_bad = -np.log(np.maximum(1 - p, 1e-12))
        negative = loss_as_bad[split:].mean() - prior * loss_as_bad[:split].mean()
        slope = np.zeros(len(rows))
        as_bad = np.concatenate([-prior * p[:split] / split, p[split:] / len(unlabelled)])
        if negative >= 0:
            slope[:split] = -prior * (1 - p[:split]) / split
            slope += as_bad
        else:  # step back from the negative estimate
            slope -= as_bad
        back = np.outer(slope, model.layers[2]) * (1 - hidden ** 2)
        found = [scaled.T @ back, back.sum(axis=0), hidden.T @ slope, np.array([slope.sum()])]
        for i, (g, (m, v)) in enumerate(zip(found, moments)):
            g = g + 1e-4 * model.layers[i] * (i % 2 == 0)
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            model.layers[i] = model.layers[i] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "quality", training: Column | None = None, max_good: int = 5_000, max_unlabelled: int = 10_000,
) -> QualityModel | None:
    """Learn from up to max_good documents labelled 1 and max_unlabelled others, taken by a hash of their id.

    The class prior is the share of 1 among the labelled training rows. training limits the rows (by
    id_column) to learn from. Without a document labelled 1 there is nothing to learn: None.
    """
    if training is not None:
        labels, everything = labels.where(training), documents.where(training)
    else:
        everything = documents
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropna()
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    prior = known.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0]
    good = known.where("label = 1").select("id", F.lit(True).alias("good")).orderBy(F.xxhash64("id"), "id").limit(max_good)
    # Unlabelled text is a sample of all text, good texts included, as the risk assumes.
    mixed = everything.select(F.col(id_column).alias("id"), F.lit(False).alias("good")).dropna().distinct()
    mixed = mixed.orderBy(F.xxhash64(F.lit(7), "id"), "id").limit(max_unlabelled)
    chosen = saved(good.unionByName(mixed), "quality-sample")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    rows = map_texts(texts.join(chosen, "id").select("id", "good", "text"), lambda x: [[features(t or b"") for t in x]], "x array<double>").collect()
    rows.sort(key=lambda r: (r["id"], r["good"]))
    parts = [np.array([r["x"] for r in rows if r["good"] == g]) for g in (True, False)]
    return fit_rows(*parts, prior) if len(parts[0]) and len(parts[1]) else None


def score(documents: DataFrame, model: QualityModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and score, higher for better texts.

    A null text counts as empty. Without a model every score is 0.5. Other columns are ignored.
    """
    def run(texts: list[bytes | None]) -> list:
        if model is None:
            return [[0.5] * len(texts)]
        return [model.score(np.stack([features(x or b"") for x in texts]))]

    return map_texts(documents.select(F.col(id_column), F.col(text_column).cast("binary")), run, "score double")
