"""Sampled segmentations of texts into SentencePiece pieces, and their decoding.

A unigram model gives each segmentation of a text a probability: the product of its pieces'. Training
on several sampled segmentations instead of one best makes a language model robust. Sampling without
replacement keeps them distinct: every segmentation gets its log probability plus Gumbel noise, and the
k largest win. They are found without listing any others, by a best-first search over the lattice: the
noise of a set of segmentations has a known maximum, so the search opens the set with the greatest one,
splits off the segmentation that attains it, and puts back the rest.

No piece of the vocabulary crosses from one word into the next, so the lattice of a text is that of its
words in a row. Lattices of frequent words are kept between texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.texts import map_texts

SPACE = "▁"
#: Edges of word lattices that a task keeps before it starts afresh.
KEPT_EDGES = 2_500_000


def extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings made longer by one character each."""
    mixed = (hashes ^ (codes.astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


class Vocabulary:
    """Pieces of a model, given as the bytes of its file, with their log probabilities.

    A BPE model stores the rank of each merge (0, -1, -2 ...) in place of a log probability; by Zipf's
    law, the piece of rank r gets a probability in proportion to 1 / (r + 1).
    """

    def __init__(self, model_bytes: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        scores = np.array([model.get_score(i) for i in normal])
        if (scores == np.round(scores)).all():
            scores = -np.log1p(np.abs(scores))
        scores -= np.log(np.exp(scores).sum())
        self.bytes = {int(pieces[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        self.rare, self.unknown = float(scores.min()), model.unk_id()
        names = [pieces[i] for i in normal]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p and p != "\n" for p in names):
            raise ValueError("the vocabulary has pieces that cross words")
        # For each length: sorted hashes of the pieces, their ids and log probabilities, which of the hashes' first
        # bits the pieces have, and which of them the beginnings of longer pieces have.
        self.tables = []
        longest = max(map(len, names))
        begun = np.zeros((longest, 1 << 18), bool)
        for length in range(1, longest + 1):
            chosen = [i for i, p in enumerate(names) if len(p) == length]
            hashes = np.zeros(len(chosen), np.uint64)
            for taken, column in enumerate(zip(*(names[i] for i in chosen))):
                if taken:
                    begun[taken - 1, hashes >> np.uint64(46)] = True
                hashes = extend(hashes, np.array([ord(c) for c in column], np.uint32))
            order = np.argsort(hashes)
            maybe = np.zeros(1 << 18, bool)
            maybe[hashes >> np.uint64(46)] = True
            self.tables.append((hashes[order], np.array(normal)[chosen][order], scores[chosen][order], maybe, begun[length - 1]))
        self.raw = [p.replace(SPACE, " ").encode() for p in pieces]
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        self.raw = pa.array(self.raw, pa.binary())

    def matches(self, codes: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length the places where pieces begin, the pieces and their log probabilities.

        left is the number of characters up to the end of the word. A character without a piece of its
        own gets one that stands for its bytes: the byte's piece, or for several bytes -1 less the code.
        """
        found, places, hashes = [], np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for length, (known, ids, scores, maybe, begun) in enumerate(self.tables, 1):
            inside = left[places] >= length
            places, hashes = places[inside], hashes[inside]
            hashes = extend(hashes, codes[places + (length - 1)])
            bits = hashes >> np.uint64(46)
            likely = np.flatnonzero(maybe[bits])
            at = np.minimum(np.searchsorted(known, hashes[likely]), len(known) - 1) if len(known) else likely[:0]
            same = known[at] == hashes[likely[: len(at)]]
            found.append((places[likely[: len(at)][same]], ids[at[same]], scores[at[same]]))
            longer = begun[bits]
            places, hashes = places[longer], hashes[longer]
        bare = np.ones(len(codes), bool)
        bare[found[0][0]] = False
        bare = np.flatnonzero(bare)
        if len(bare):
            spelled = np.array([self.bytes.get(c, self.unknown) if c < 128 or not self.bytes else -1 - c for c in codes[bare].tolist()])
            found[0] = tuple(map(np.concatenate, zip(found[0], (bare, spelled, np.full(len(bare), 2 * self.rare)))))
        return found

    def spell(self, pieces: np.ndarray) -> np.ndarray:
        """Pieces with those that stand for a character replaced by its bytes."""
        if not len(pieces) or pieces.min() >= 0:
            return pieces
        return np.array([q for p in pieces.tolist() for q in ([p] if p >= 0 else [self.bytes[b] for b in chr(-1 - p).encode()])], np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of an array of pieces, without the space that encoding puts in front."""
        if not len(ids):
            return ""
        _, ends, joined = self.raw.take(pa.array(ids)).buffers()  # Arrow keeps the pieces' bytes end to end
        text = joined.to_pybytes()[: np.frombuffer(ends, np.int32)[len(ids)]].decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def draws(seeds: np.ndarray | int, step: int) -> np.ndarray:
    """Uniform numbers above 0 and below 1, a function of seed and step alone."""
    with np.errstate(over="ignore"):
        x = np.asarray(seeds, np.uint64) + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(np.float64) / (1 << 52) + 2.0**-54


class Lattices:
    """Word lattices as arrays: a node per place in a word, and its outgoing edges, longest piece first.

    The mass of a node is the log probability of all ways to finish the word from it; it gives each edge
    its chance, the probability that a segmentation which reaches the node goes on with that edge.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.first = np.zeros(1 << 16, np.int64)
        self.piece, self.after, self.logs, self.sums = (np.zeros(1 << 18, t) for t in (np.int32, np.int32, np.float64, np.float64))
        self.clear()

    def clear(self) -> None:
        self.starts: dict[str, int] = {}
        self.nodes, self.edges = 1, 1  # node 0 ends every word

    def store(self, name: str, at: int, values: np.ndarray) -> None:
        array = getattr(self, name)
        if at + len(values) >= len(array):
            array = np.concatenate([array, np.zeros(len(array) + len(values), array.dtype)])
            setattr(self, name, array)
        array[at : at + len(values)] = values

    def add(self, words: list[str]) -> None:
        """Build the lattices of new words together."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))  # characters from here to the word's end
        matches = self.vocabulary.matches(codes, left)
        edges_of = np.zeros(len(codes), np.int64)
        for places, _, _ in matches:
            edges_of[places] += 1
        # Nodes are numbered from the ends of the words, so that each comes after those it leads to.
        order = np.argsort(left, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        ends = np.cumsum(edges_of[order])
        begins = ends - edges_of[order]
        piece, after = np.empty(ends[-1], np.int32), np.empty(ends[-1], np.int64)
        scores, filled = np.empty(ends[-1]), begins.copy()
        for length in range(len(matches), 0, -1):
            places, ids, found = matches[length - 1]
            node = rank[places]
            at = filled[node]
            filled[node] += 1
            piece[at], scores[at] = ids, found
            after[at] = np.where(left[places] > length, rank[np.minimum(places + length, len(codes) - 1)] + 1, 0)
        mass, sums = np.zeros(len(codes) + 1), np.empty_like(scores)
        low = 0
        for high in np.cumsum(np.bincount(left)[1:]).tolist():
            a, b, starts = begins[low], ends[high - 1], begins[low:high] - begins[low]
            total = scores[a:b] + mass[after[a:b]]
            top = np.maximum.reduceat(total, starts)
            total -= np.repeat(top, edges_of[order[low:high]])
            weight = np.exp(total)
            whole = np.add.reduceat(weight, starts)
            mass[low + 1 : high + 1] = top + np.log(whole)
            repeated = np.repeat(whole, edges_of[order[low:high]])
            scores[a:b] = total - np.log(repeated)
            weight /= repeated
            passed = np.cumsum(weight)
            sums[a:b] = passed - np.repeat(passed[starts] - weight[starts], edges_of[order[low:high]])
            low = high
        sums[ends - 1] = 2.0  # no draw passes the last edge
        self.store("first", self.nodes, begins + self.edges)
        for name, values in (("piece", piece), ("after", np.where(after > 0, after + self.nodes - 1, 0)), ("logs", scores), ("sums", sums)):
            self.store(name, self.edges, values)
        self.starts.update(zip(words, (rank[np.cumsum(sizes) - sizes] + self.nodes).tolist()))
        self.nodes, self.edges = self.nodes + len(codes), self.edges + len(piece)

    def others(self, closed: list[int]) -> tuple[list[int], list[float]]:
        """The edges beside those closed that leave the same node, and their chances."""
        node = int(self.first[: self.nodes].searchsorted(closed[0], side="right")) - 1
        end = self.first[node + 1] if node + 1 < self.nodes else self.edges
        free = [x for x in range(int(self.first[node]), int(end)) if x not in closed]
        return free, [math.exp(self.logs[x]) for x in free]

    def dive(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment words from these nodes on at random: all edges taken in order, and how many for each word."""
        lengths, which, taken = np.zeros(len(nodes), np.int64), np.arange(len(nodes)), []
        at = nodes
        while True:
            live = np.flatnonzero(at)
            if not len(live):
                break
            at, which = at[live], which[live]
            edge, draw = self.first[at], draws(seeds[which], len(taken))
            passed = np.flatnonzero(draw > self.sums[edge])
            while len(passed):
                edge[passed] += 1
                passed = passed[draw[passed] > self.sums[edge[passed]]]
            taken.append((which, edge))
            lengths[which] += 1
            at = self.after[edge]
        begins = np.cumsum(lengths) - lengths
        edges = np.empty(int(lengths.sum()), np.int64)
        for step, (which, edge) in enumerate(taken):
            edges[begins[which] + step] = edge
        return edges, lengths


def gumbel_below(location: np.ndarray, bound: float, uniform: np.ndarray) -> np.ndarray:
    """Gumbel noise about the locations, given that it stays below the bound."""
    return -np.logaddexp(-bound, np.log(-np.log(uniform)) - location)


@dataclass
class Route:
    """A segmentation found, and for its first steps the noisy maximum of those that leave it there.

    Noise spans less than SPAN, so steps whose probability is that much below the k-th cannot win and
    are not listed.
    """
    edges: np.ndarray
    words: np.ndarray
    maxima: np.ndarray
    closed: dict[int, list[int]]  # edges at a step that other paths have taken


#: Distance of the largest from the smallest Gumbel noise that draws() can give, and a little more.
SPAN = 45.0


class Search:
    """Best-first search for the k segmentations of a text with the greatest noisy log probability.

    Draws depend on the seed alone. wanted holds the nodes from which the next segmentation has yet to
    be completed at random, or None when the search is over.
    """

    def __init__(self, lattices: Lattices, starts: np.ndarray, k: int, seed: int):
        self.lattices, self.starts, self.k, self.seed = lattices, starts, k, seed
        self.paths: list[Route] = []
        self.found: list[tuple[np.ndarray, float]] = []
        self.bound = float(-np.log(-np.log(draws(seed, 1 << 20))))  # the noisy maximum of all
        self.begun: tuple = (np.zeros(0, np.int64), np.zeros(0, np.int64), 0, {})
        self.wanted: np.ndarray | None = starts

    def complete(self, tail: np.ndarray, lengths: np.ndarray) -> None:
        """Take in the edges that complete the segmentation begun, then choose where to branch off next."""
        edges, words, step, closed = self.begun
        edges = np.concatenate([edges, tail])
        logs = self.lattices.logs[edges]
        total = np.cumsum(logs)
        self.found.append((self.lattices.vocabulary.spell(self.lattices.piece[edges]), float(total[-1]) if len(total) else 0.0))
        near = min(len(edges), step + 192)
        left = sum(self.lattices.others([int(edges[step]), *closed[step]])[1]) if closed else 0.0
        while True:
            before = total[:near] - logs[:near]
            others = -np.expm1(logs[:near])
            others[others < 1e-15] = 0
            if closed:
                others[step] = left
            with np.errstate(divide="ignore"):
                location = before + np.log(others)
            location[:step] = -np.inf
            enough = np.sort(location)[-self.k] - SPAN if len(location) >= self.k else -np.inf
            if near == len(edges) or total[near - 1] < enough:
                break
            near = min(len(edges), 2 * near)
        noise = draws(np.arange(near, dtype=np.uint64) + np.uint64(self.seed), (1 << 21) + len(self.found))
        words = np.concatenate([words, np.repeat(np.arange(len(self.starts) - len(lengths), len(self.starts))[:near], lengths[:near])])[:near]
        self.paths.append(Route(edges, words, gumbel_below(location, self.bound, noise), closed))
        self.branch()

    def branch(self) -> None:
        tops = [x.maxima.max(initial=-np.inf) for x in self.paths]
        source = self.paths[int(np.argmax(tops))]
        self.bound, self.wanted = float(max(tops)), None
        if len(self.found) == self.k or self.bound == -np.inf:
            return
        step = int(source.maxima.argmax())
        source.maxima[step] = -np.inf  # what else leaves there now belongs to the new path
        closed = [int(source.edges[step]), *source.closed.get(step, [])]
        free, chances = self.lattices.others(closed)
        sums = np.cumsum(chances)
        edge = free[int(sums.searchsorted(sums[-1] * draws(self.seed, (1 << 22) + len(self.found))))]
        word = source.words[step]
        self.begun = (np.append(source.edges[:step], edge), source.words[: step + 1], step, {step: closed})
        self.wanted = np.append(self.lattices.after[edge], self.starts[word + 1 :])


def search_all(searches: list[Search], lattices: Lattices) -> None:
    """Run searches side by side, completing one segmentation of each at a time."""
    while live := [x for x in searches if x.wanted is not None]:
        sizes = [len(x.wanted) for x in live]
        word_ends = np.cumsum(sizes)
        number = np.arange(word_ends[-1]) - np.repeat(word_ends - sizes, sizes)
        rounds = np.repeat(np.array([x.seed + (len(x.found) << 40) for x in live], np.uint64), sizes)
        seeds = (draws(rounds + number.astype(np.uint64), 2) * 2.0**62).astype(np.uint64)
        edges, lengths = lattices.dive(np.concatenate([x.wanted for x in live]), seeds)
        edge_ends = np.concatenate([[0], np.cumsum(lengths)])[word_ends]
        word = edge = 0
        for search, word_end, edge_end in zip(live, word_ends.tolist(), edge_ends.tolist()):
            search.complete(edges[edge:edge_end], lengths[word:word_end])
            word, edge = word_end, edge_end


def split_words(text: str) -> list[str]:
    """Stretches that no piece crosses: line breaks, and spaces with the word behind them."""
    return re.findall(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+", SPACE + text.replace(" ", SPACE)) if text else []


class Sampler:
    """Samples segmentations of texts; each task builds its lattices anew."""

    def __init__(self, model_bytes: bytes, k: int = 2, seed: int = 0):
        self.model_bytes, self.k, self.seed = model_bytes, k, seed
        self.lattices: Lattices | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"lattices": None}

    def __call__(self, keys: list[int], texts: list[str | None]) -> list[Search]:
        """A finished search per text, seeded by its key."""
        if self.lattices is None:
            self.lattices = Lattices(Vocabulary(self.model_bytes))
        lattices = self.lattices
        if lattices.edges > KEPT_EDGES:
            lattices.clear()
        words = [split_words(x or "") for x in texts]
        if new := list({w for x in words for w in x} - lattices.starts.keys()):
            lattices.add(new)
        starts = [np.fromiter(map(lattices.starts.__getitem__, x), np.int64, len(x)) for x in words]
        mixed = [(k * 0x9E3779B97F4A7C15 + self.seed * 0xD1B54A32D192ED03) & (1 << 62) - 1 for k in keys]
        searches = [Search(lattices, x, self.k, seed) for x, seed in zip(starts, mixed)]
        search_all(searches, lattices)
        return searches


def log_inclusion(log_probability: float, threshold: float) -> float:
    """Log probability that a segmentation passes the threshold, which estimates that it is sampled."""
    if threshold == -math.inf:
        return 0.0
    x = log_probability - threshold
    return x if x < -30 else math.log(-math.expm1(-math.exp(min(x, 30))))


def sample_segmentations(
    documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", k: int = 2, seed: int = 0,
) -> DataFrame:
    """Up to k rows per document, each a distinct segmentation: the id, sample (from 1), pieces (ids),
    log_probability, log_inclusion and exact, which tells whether the pieces decode to the text.

    Draws are seeded by the id, so a document gets the same samples in any partition. log_inclusion is
    the log probability that a sample of this size holds the segmentation, for weighting it. A short text
    may have fewer than k segmentations; then all are returned with log_inclusion 0. A null or empty text
    has one segmentation without pieces. Repeated rows get equal samples; other columns are ignored.
    """
    sampler = Sampler(Path(model_file).read_bytes(), k, seed)
    kind = "found array<struct<sample int, pieces array<int>, log_probability double, log_inclusion double, exact boolean>>"

    def run(keys: list[int], texts: list[str | None]) -> list:
        searches = sampler(keys, texts)
        decode = sampler.lattices.vocabulary.decode
        rows = [(n, pieces, p, log_inclusion(p, x.bound), decode(pieces) == (text or "").replace(SPACE, " "))
                for x, text in zip(searches, texts) for n, (pieces, p) in enumerate(x.found, 1)]
        sample, pieces, logs, inclusion, exact = zip(*rows)
        ends = lambda sizes: pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        lists = pa.ListArray.from_arrays(ends([len(x) for x in pieces]), pa.array(np.concatenate(pieces), pa.int32()))
        columns = [pa.array(sample, pa.int32()), lists, pa.array(logs), pa.array(inclusion), pa.array(exact)]
        struct = pa.StructArray.from_arrays(columns, ["sample", "pieces", "log_probability", "log_inclusion", "exact"])
        return [pa.ListArray.from_arrays(ends([len(x.found) for x in searches]), struct)]

    read = documents.select(F.col(id_column), F.xxhash64(F.col(id_column)).alias("_key"), F.col(text_column))
    return map_texts(read, run, kind, inputs=2, max_bytes=1 << 20).select(id_column, F.inline("found"))


def decode_pieces(encoded: DataFrame, model_file: str, pieces_column: str = "pieces", text_column: str = "text") -> DataFrame:
    """Replace a column of piece ids by the text that they spell; null pieces give a null text."""
    model_bytes = Path(model_file).read_bytes()

    @F.pandas_udf("string")
    def decoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(model_bytes)
        for found in parts:
            yield found.map(lambda x: None if x is None else vocabulary.decode(x))

    return encoded.withColumn(text_column, decoded(F.col(pieces_column))).drop(*({pieces_column} - {text_column}))
