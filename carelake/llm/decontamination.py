"""Passages of benchmark items within documents, found by edit distance on words.

Windows of items and documents are read by random walks: at each step a walk notes the word under it, and
a coin that depends on word and step tells whether it moves on. Two walks with the same coins fall into
step again soon after an edit, so a small edit distance becomes a small Hamming distance between what they
note. A few sampled steps are a window's key. Equal keys give candidates, over as many repeats with other
coins as an item's length needs for the target recall; exact edit distance decides.
Before that, 64-bit signatures of words sort out the places that lack too many of the item's words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.texts import map_texts, saved

#: Vowel signs and tone marks of Thai, Lao, Burmese and Khmer, which belong to the letter before them.
MARKS = "\u0e31\u0e34-\u0e3a\u0e47-\u0e4e\u0eb1\u0eb4-\u0ebc\u0ec8-\u0ece\u102b-\u103e\u17b4-\u17d3"
EDGES = re.compile(rf"^[^\w{MARKS}]+|[^\w{MARKS}]+$")
#: A character of a script without spaces between words (these, Chinese and Japanese), and punctuation around it.
LETTERS = "\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
UNSPACED = re.compile(rf"[^\w\s{LETTERS}]*([{LETTERS}][{MARKS}]*)[^\w\s{LETTERS}]*")
#: Words of items that are searched in one pass, and places that are looked at together.
PASS_WORDS, PLACES = 500_000, 1 << 20
#: Share of items with the most edits allowed that the search finds at least, whatever their length.
RECALL = 0.998
#: Items of fewer words match as they are. Repeats are measured on items up to the second length, as longer ones need no more.
SHORTEST, MEASURED = 5, 80


def split(text: str | None) -> list[str]:
    """Lower-case words, split at white space; each character of a script without spaces is one."""
    text = (text or "").lower()
    return (text if text.isascii() else UNSPACED.sub(r" \1 ", text)).split()


def words(text: str | None) -> list[str]:
    """The words of a text without punctuation at their ends."""
    return [EDGES.sub("", x) for x in split(text)]


class Numbers(dict):
    """The number of each word as it stands in a text: that of the vocabulary's word, or 0."""

    def __init__(self, vocabulary: dict[str, int]):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        number = self.vocabulary.get(EDGES.sub("", word), 0)
        if len(self) < 500_000:  # spares looking at frequent words again
            self[word] = number
        return number


def mix(numbers: np.ndarray) -> np.ndarray:
    numbers = numbers * np.uint64(0x9E3779B97F4A7C15)
    return numbers ^ (numbers >> np.uint64(29))


def run_keys(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of so many words, by where it starts."""
    n = max(0, len(ids) - size + 1)
    keys = np.full(n, size, np.uint64)
    for i in range(size):
        keys = mix(keys ^ ids[i : i + n].astype(np.uint64))
    return keys


def window_words(length: int) -> int:
    """The words of an item's windows: about a third of a long item, all of the shortest."""
    return 5 if length < 30 else 10 if length < 60 else 20


def sampled_steps(length: int) -> int:
    """How many steps make a key: fewer for short items, whose edits leave only short runs."""
    return 2 if length < 10 else 3 if length < 20 else 4


def walk_keys(ids: np.ndarray, window: int, repeat: int, stride: int = 1) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(places, keys, last places) of the windows that start at every stride-th word, by the number of sampled steps.

    Windows whose sampled steps see an unknown word or one word twice have no key.
    """
    random = np.random.default_rng([window, repeat])
    steps = np.sort(random.choice(np.arange(1, 2 * window), 3, replace=False)).tolist()
    ids = np.concatenate([ids, np.zeros(2 * window, np.int64)])
    coins = mix(mix(ids.astype(np.uint64) ^ random.integers(1 << 63, dtype=np.uint64))).view(np.int64)
    start = np.arange(0, len(ids) - 2 * window, stride)
    start = start[ids[start] > 0]
    at, last, keys, found = start, start, mix(ids[start].view(np.uint64)), {}
    for step in range(steps[-1] + 1):
        if step in steps:
            words = ids[at]
            good = np.flatnonzero((at > last) & (words > 0))
            start, at, last = start[good], at[good], at[good]
            keys = mix(keys[good] ^ words[good].view(np.uint64))
            found[len(found) + 2] = start, keys, last
        at = at + (coins[at] >> step & 1)
    return found


def item_keys(ids: np.ndarray, ends: np.ndarray, window: int, samples: int, repeat: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, keys) of the windows that end within their item; ends has where each word's item ends."""
    places, keys, last = walk_keys(ids, window, repeat)[samples]
    inside = last < ends[places]
    return places[inside], keys[inside]


@lru_cache(maxsize=None)
def repeats_needed(length: int, edits: int) -> int:
    """Repeats after which RECALL of 500 made-up items of this length, each with so many edits, share a key with their copy."""
    if length > MEASURED:
        return repeats_needed(MEASURED, -(-edits * MEASURED // length))
    random, count, window = np.random.default_rng(length), 500, window_words(length)
    items = random.integers(1, 1 << 40, (count, length))
    copies = []
    for item in items.tolist():
        for at in sorted(random.choice(length, edits, replace=False).tolist(), reverse=True):
            item[at : at + 1] = [[], [item[at], 0], [0]][random.integers(3)]
        copies += [0] * int(random.integers(window)) + item
    text, ends, found = np.array(copies), np.repeat(np.arange(1, count + 1) * length, length), np.zeros(count, bool)
    for repeat in range(64):
        places, keys = item_keys(items.ravel(), ends, window, sampled_steps(length), repeat)
        found[places[np.isin(keys, walk_keys(text, window, repeat, window // 5)[sampled_steps(length)][1])] // length] = True
        if found.mean() >= RECALL:
            break
    return repeat + 1


def signatures(ids: np.ndarray) -> np.ndarray:
    """One of 64 bits for each known word, none for the unknown word 0."""
    return np.where(ids > 0, np.uint64(1) << (mix(ids.astype(np.uint64)) >> np.uint64(58)), np.uint64(0))


def best_distance(item: list[int], text: list[int]) -> tuple[int, int]:
    """(edits, end): the least edit distance of item to any run of text, and where the first such run ends.

    Bit-parallel: a column of the distance table is one number with a bit per word of the item.
    """
    n, masks = len(item), defaultdict(int)
    for i, word in enumerate(item):
        masks[word] |= 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, edits = full, 0, n
    best = (n, 0)
    for end, word in enumerate(text, 1):
        match = masks[word] if word and word in masks else 0
        across = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(across | up) & full, up & across
        edits += bool(rise & top) - bool(fall & top)
        if edits < best[0]:
            best = (edits, end)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        vertical = match | down
        up, down = fall | ~(vertical | rise) & full, rise & vertical
    return best


@dataclass
class ItemIndex:
    """Items of one pass: their words as numbers and the sorted keys of their windows."""
    ids: list[int]
    max_edit_share: float
    vocabulary: dict[str, int] = field(default_factory=dict)
    items: list[list[int]] = field(default_factory=list)
    different: list[set[int]] = field(default_factory=list)
    numbers: Numbers | None = None
    lengths: np.ndarray | None = None
    limits: np.ndarray | None = None  # the most edits of each item
    signs: np.ndarray | None = None
    whole: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)  # the shortest items, by length
    tables: dict[tuple[int, int], dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]] = field(default_factory=dict)  # by window and repeat

    def add(self, texts: list[list[str]]) -> "ItemIndex":
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
        self.items = [[number(w) for w in x] for x in texts]
        self.different = [set(x) for x in self.items]
        self.numbers = Numbers(self.vocabulary)
        self.lengths = np.array([len(x) for x in self.items])
        self.limits = np.array([int(self.max_edit_share * len(x)) for x in self.items])
        self.signs = np.array([np.bitwise_or.reduce(signatures(np.array(x))) for x in self.items], np.uint64)
        table = lambda keys, owner, shift: tuple(x[np.argsort(keys, kind="stable")] for x in (keys, owner, shift))
        kinds = defaultdict(list)
        for i, length in enumerate(self.lengths.tolist()):
            kinds[(0, length, 0) if length < SHORTEST else (window_words(length), sampled_steps(length), repeats_needed(length, int(self.limits[i])))].append(i)
        for (window, samples, repeats), found in sorted(kinds.items()):
            flat = np.fromiter(chain.from_iterable(self.items[i] for i in found), np.int64)
            sizes = self.lengths[found]
            ends = np.cumsum(sizes)
            owner, start = np.repeat(found, sizes), np.repeat(ends - sizes, sizes)
            if not window:
                self.whole[samples] = table(run_keys(flat, samples)[::samples], np.array(found), np.zeros(len(found), np.int64))
            for repeat in range(repeats):
                places, keys = item_keys(flat, np.repeat(ends, sizes), window, samples, repeat)
                tables = self.tables.setdefault((window, repeat), {})
                new = keys, owner[places], places - start[places]
                tables[samples] = table(*(np.concatenate(x) for x in zip(tables[samples], new)) if samples in tables else new)
        return self

    def lookups(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """(places in the text, their keys, the items' keys that they are looked up in)."""
        for length, table in self.whole.items():
            keys = run_keys(ids, length)
            yield np.arange(len(keys)), keys, table
        for (window, repeat), tables in self.tables.items():
            found = walk_keys(ids, window, repeat, window // 5)
            for samples, table in tables.items():
                yield *found[samples][:2], table

    def candidates(self, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Distinct (text, item, place): where in a text an item may begin, in steps of 4 words.

        ids holds the words of all texts one after another; begins marks where each starts.
        """
        found = [np.zeros((0, 3), np.int64)]
        spans = [signatures(ids)]  # of 1, 2, 4 and so on words from each place
        while 1 << len(spans) <= (self.lengths + 2 * self.limits).max():
            reach = 1 << (len(spans) - 1)
            spans.append(spans[-1].copy())
            spans[-1][:-reach] |= spans[-2][reach:]
        spans = np.stack(spans)
        for places, own, (keys, owner, shift) in self.lookups(ids):
            # Most windows are sorted out by a few bits of their hash.
            seen = np.zeros(1 << 22, bool)
            seen[keys >> np.uint64(42)] = True
            hit = np.flatnonzero(seen[own >> np.uint64(42)])
            low = np.searchsorted(keys, own[hit], "left")
            n = np.searchsorted(keys, own[hit], "right") - low
            hit, low, n = hit[n > 0], low[n > 0], n[n > 0]
            total = np.cumsum(n)
            cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, PLACES)).tolist() + [len(n)]
            for i, j in zip(cuts, cuts[1:]):
                many = n[i:j]
                entry = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low[i:j], many)
                item, at = owner[entry], np.repeat(places[hit[i:j]], many)
                begin, limit = at - shift[entry], self.limits[item]
                start = np.maximum(begin - limit, 0)
                end = np.minimum(begin + self.lengths[item] + limit, len(ids))
                level = np.frexp(end - start)[1] - 1
                held = spans[level, start] | spans[level, end - (1 << level)]
                good = np.bitwise_count(self.signs[item] & ~held) <= limit
                item, at, begin = item[good], at[good], begin[good]
                text = np.searchsorted(begins, at, "right") - 1
                found.append(np.unique(np.stack([text, item, (begin - begins[text]) // 4], axis=1), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the items found in it, each with its best match."""
        number = self.numbers.__getitem__
        numbered = [list(map(number, split(x))) for x in texts]
        begins = np.concatenate([[0], np.cumsum([len(x) for x in numbered])]).astype(np.int64)
        ids = np.fromiter(chain.from_iterable(numbered), np.int64, int(begins[-1]))
        best: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        for text, item, place in self.candidates(ids, begins).tolist():
            pattern, known = self.items[item], best[text].get(item)
            limit = int(self.max_edit_share * len(pattern))
            low = max(0, 4 * place - limit)
            stretch = numbered[text][low : max(0, 4 * place + 4 + len(pattern) + limit)]
            # Each different word of the item that the stretch lacks costs an edit.
            if known and not known[0] or len(self.different[item].difference(stretch)) > limit:
                continue
            edits, end = best_distance(pattern, stretch)
            if edits <= limit and (not known or edits < known[0]):
                best[text][item] = (edits, low + end)
        return [[{"item": self.ids[i], "edits": e, "similarity": 1 - e / len(self.items[i]), "end_word": end}
                 for i, (e, end) in sorted(x.items())] for x in best]


def item_indexes(items: DataFrame, id_column: str, text_column: str, max_edit_share: float) -> Iterator[ItemIndex]:
    """Indexes of all items, each over a bounded number of words."""
    ids, texts, size = [], [], 0
    for row in items.select(id_column, text_column).dropna().distinct().orderBy(id_column, text_column).toLocalIterator():
        found = words(row[1])
        if not any(found):
            continue
        if ids and size + len(found) > PASS_WORDS:
            yield ItemIndex(ids, max_edit_share).add(texts)
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(found)
        size += len(found)
    if ids:
        yield ItemIndex(ids, max_edit_share).add(texts)


def find_contamination(
    documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id_column: str = "item_id", item_text_column: str = "text", max_edit_share: float = 0.2,
) -> DataFrame:
    """One row per document and benchmark item that it holds: both ids, edits, similarity and end_word.

    An item is held if a run of the document's words turns into it by edits of at most max_edit_share of
    its words, so one of fewer words than an edit needs (5 at a share of 0.2) only if it occurs as it is.
    edits are the fewest of any run and end_word counts the words up to its end. In scripts without spaces
    each character counts as a word. Items that are null or have no word match nothing. Of longer items with
    the most edits allowed, at least 99 % are found. Items are searched in passes of 500,000 words, one after
    another and each against all documents, so the index in memory is bounded.
    Null and empty texts hold nothing; other columns are ignored.
    """
    read = documents.select(F.col(id_column), F.col(text_column)).where(F.col(text_column).isNotNull())
    item_type = items.schema[item_id_column].dataType.simpleString()
    kind = f"found array<struct<item {item_type}, edits int, similarity double, end_word bigint>>"
    search = lambda index: map_texts(read, lambda texts: [index.search(texts)], kind)
    indexes = item_indexes(items, item_id_column, item_text_column, max_edit_share)
    index, whole = next(indexes, None), None
    while index:
        found, index = search(index), next(indexes, None)
        if index or whole:  # the result is stored, so that its index can be freed
            found = saved(found.where(F.size("found") > 0), "benchmark-pass")
        whole = whole.unionByName(found) if whole else found
    if whole is None:
        whole = read.select(id_column, F.lit(None).cast(kind.partition(" ")[2]).alias("found"))
    row = whole.select(F.col(id_column).alias("_id"), F.explode("found").alias("_found"))
    return row.select(F.col("_id").alias(id_column), F.col("_found.item").alias(item_id_column), "_found.edits", "_found.similarity", "_found.end_word")
