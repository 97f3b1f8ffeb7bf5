"""Secrets in texts: credentials by pattern, and weaker candidates by the parts found near them.

Many credentials come in parts: an identifier, a secret and the endpoint they open. A random-looking
string alone is no proof, so such weak candidates are reported only where complementary parts occur
in the same scope: a stretch of text around the identifier or endpoint, within one paragraph.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.texts import map_texts

#: Order in which kinds are listed where spans start at the same character.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
#: Characters that a scope reaches to either side of an identifier or endpoint.
REACH = 300

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
IDENTIFIER = re.compile(r"""(?ai)\b(?:client|account|user|tenant|access_?key)_?(?:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{4,}""")
ENDPOINT = re.compile(r"(?ai)\b(?:https?|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?|s3|sftp)://[^\s\"'<>]+")
#: May follow the = of a NAME=value pair.
CANDIDATE = re.compile(r"(?a)(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
#: Letters, each with those that often follow it in words and names.
FOLLOWERS = (
    "abcdgilmnprstuvy baeiloruy caehiklortu daeiou eacdefglmnprstvxy faefiortu gehinr haeiot iabcdefglmnoprstv kes ladeilostuy maeiops "
    "nacdegiostuy obcdflmnoprstuvw paeiloprtuy qu racdegiklmnorstuy sacehiopstu taehiorstuwy ubcelmnprst vaei waehios xpt yor")
COMMON_PAIRS = {x[0] + y for x in FOLLOWERS.split() for y in x[1:]}
HEX_DIGITS = re.compile(r"(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f-]+")
#: Bits that a random-looking string has for each pair of characters, at least.
RANDOM_BITS = 4.6


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of assignments of 8 or more characters, access identifiers and long hex runs."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


@cache
def _pair_bits(pair: str) -> float:
    """About how many bits the second of two characters takes where words, names and numbers are expected."""
    if pair.isalpha():
        if pair[0].islower() and pair[1].isupper():
            return 6.0
        return 3.0 if pair.lower() in COMMON_PAIRS else 8.0
    return 3.3 if pair.isdigit() else 7.0


def _random_looking(value: str) -> bool:
    """Whether the characters are as hard to foretell as random ones: the mean entropy of pairs, in any alphabet."""
    if len(set(value)) < 8:
        return False
    if HEX_DIGITS.fullmatch(value):  # no words are that long in these letters
        return True
    bits = [_pair_bits(part[i : i + 2]) for part in re.split("[^A-Za-z0-9]+", value) for i in range(len(part) - 1)]
    return len(bits) >= 12 and sum(bits) >= RANDOM_BITS * len(bits)


def _touches(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether an interval meets one of the sorted, disjoint spans."""
    i = bisect_right(spans, (end - 1, float("inf"))) - 1
    return i >= 0 and spans[i][1] > start


def linked_spans(text: str, base: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Weak parts that their complements confirm: an interval join of identifiers, secrets and endpoints.

    A random-looking string counts with an identifier or endpoint in scope; an identifier or endpoint
    counts with a secret in scope (a random-looking string or one of the base spans).
    """
    anchors = [(*m.span(), "identifier") for m in IDENTIFIER.finditer(text)]
    if "://" in text:
        anchors += [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)]
    access = [x for x in base if x[2] == "access"]
    if not anchors and not access:
        return []
    taken: list[tuple[int, int]] = []
    for start, end, _ in sorted(base + anchors):  # overlapping spans are merged
        if taken and start < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
        else:
            taken.append((start, end))
    weak = [m.span() for m in CANDIDATE.finditer(text) if _random_looking(m[0]) and not _touches(taken, *m.span())]
    breaks = [m.start() for m in re.finditer(r"\n[^\S\n]*\n", text)]

    def scope(start: int, end: int) -> tuple[int, int]:
        i, j = bisect_left(breaks, start), bisect_left(breaks, end)
        return (max(start - REACH, breaks[i - 1] if i else 0), min(end + REACH, breaks[j] if j < len(breaks) else len(text)))

    secrets = sorted([*weak, *(x[:2] for x in base if x[2] != "access")])
    starts, latest = [x[0] for x in secrets], 0
    reach = [latest := max(latest, x[1]) for x in secrets]  # the furthest end so far
    found, scopes = [], []
    for start, end, kind in anchors + access:
        low, high = scope(start, end)
        scopes.append((low, high))
        i = bisect_left(starts, high) - 1
        if kind != "access" and i >= 0 and reach[i] > low:
            found.append((start, end, kind))
    merged: list[tuple[int, int]] = []
    for low, high in sorted(scopes):
        if merged and low <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
        else:
            merged.append((low, high))
    return found + [(start, end, "secret") for start, end in weak if _touches(merged, start, end)]


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and found, an array of (kind, start, end, linked) by position.

    Positions count characters, ends are exclusive. linked marks the weak parts that are reported for
    what stands near them. A null or empty text has an empty array. Other columns are ignored.
    """
    def spans(text: str | None) -> list[dict]:
        base = base_spans(text or "")
        extra = linked_spans(text or "", base)
        rows = [(s, KINDS.index(k), e, False) for s, e, k in base] + [(s, KINDS.index(k), e, True) for s, e, k in extra]
        return [{"kind": KINDS[k], "start": s, "end": e, "linked": x} for s, k, e, x in sorted(rows)]

    return map_texts(
        documents.select(F.col(id_column), F.col(text_column)), lambda texts: [[spans(x) for x in texts]],
        "found array<struct<kind string, start bigint, end bigint, linked boolean>>")
