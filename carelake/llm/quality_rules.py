"""Rules that reject repetitive or incompressible texts.

A text that zstandard shrinks far more than prose repeats itself; one that it hardly shrinks is noise,
such as encoded data. The ratio grows with the length of a text, so each band of lengths has its own
limits. The same test on chunks of fixed size finds long stretches of either kind within good text.
"""

from __future__ import annotations

import random

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.texts import map_texts

#: (UTF-8 bytes up to which the band holds, least ratio, greatest ratio) for whole documents. The least ratio lies
#: between base64 (up to 1.26, 1.29, 1.32 and 1.33 in the bands from 501 bytes on) and prose (from 1.33, 1.43, 1.66
#: and 2.0). Shorter prose may not shrink at all. Hexadecimal digits shrink as much as prose of some scripts.
BANDS = ((500, 0.0, 3.5), (1_000, 1.29, 4.0), (2_000, 1.36, 4.0), (10_000, 1.5, 5.0), (50_000, 1.5, 6.0), (float("inf"), 1.5, 8.0))
#: Size of a chunk in bytes, its least and greatest ratio (base64 has 1.31, prose 1.8 and more), and the share of a
#: text in bad chunks that rejects it.
CHUNK, CHUNK_LIMITS, CHUNK_SHARE = 4_096, (1.5, 5.0), 0.3
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of so many words which occurs at least twice; the first time counts."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    # Odd multipliers from a fixed seed turn a window into one 64-bit number.
    factors = [random.Random(i).getrandbits(64) | 1 for i in range(window)]
    mixed = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = sum(mixed[i : i + n] * np.uint64(f) for i, f in enumerate(factors))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def compression_verdict(text: bytes, pack: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """(ratio of the whole text, share of it in chunks outside the limits, whether both are within their limits)."""
    if not text:
        return 0.0, 0.0, False
    ratio = len(text) / len(pack.compress(text))
    low, high = next((low, high) for size, low, high in BANDS if len(text) <= size)
    bad = 0
    for start in range(0, len(text), CHUNK) if len(text) >= CHUNK else ():
        chunk = text[min(start, len(text) - CHUNK) :][:CHUNK]  # the last one reaches back to have full size
        if not CHUNK_LIMITS[0] <= CHUNK / len(pack.compress(chunk)) <= CHUNK_LIMITS[1]:
            bad += min(CHUNK, len(text) - start)
    share = bad / len(text)
    return ratio, share, low <= ratio <= high and share <= CHUNK_SHARE


def apply_rules(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its counts, its compression figures and the verdicts.

    n_words and word_chars count words split at ASCII white space and their characters, n_symbols the
    characters # * $ % & | < >, n_dup_lines the lines with a word that equal an earlier line, and
    n_repeat_words the words in repeated 8-word windows. base_failed marks under 20 words or over 30 %
    repeated words; kept needs base_failed false and the compression within its limits. A null text
    counts as empty and fails. Other columns are ignored.
    """
    def run(texts: list[bytes | None]) -> list:
        pack, rows = zstandard.ZstdCompressor(level=3), []
        for text in texts:
            text = text or b""
            words = text.split()
            # Bytes that begin a character, without white space.
            raw = np.frombuffer(text, np.uint8)
            chars = int(((raw & 0xC0) != 0x80).sum()) - sum(text.count(c) for c in WHITE_SPACE)
            lines = [x for x in text.split(b"\n") if x.strip(WHITE_SPACE)]
            repeats = repeated_words(words)
            failed = len(words) < 20 or 100 * repeats > 30 * len(words)
            ratio, share, good = compression_verdict(text, pack)
            rows.append((len(words), chars, sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)),
                         repeats, ratio, share, failed, good and not failed))
        return list(map(list, zip(*rows)))

    return map_texts(
        documents.select(F.col(id_column), F.col(text_column).cast("binary")), run,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "ratio double, bad_chunks double, base_failed boolean, kept boolean")
