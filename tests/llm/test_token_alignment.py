"""Token alignment against a token-by-token version, on rows made up for the tests."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelake.llm import token_alignment as alignment

SCHEMA = "doc_id long, text string, links string, a int"


@pytest.fixture(scope="module")
def models():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def brute_force(known, text):
    """Groups of (a ids, b ids), by walking along both texts byte by byte."""
    full = " " + (text or "")
    a, b = known.a.encode(full, add_special_tokens=False).ids, known.b.encode(text or "")
    if not text or any(b"".join(table[i] for i in ids) != full.encode() for table, ids in ((known.a_bytes, a), (known.b_bytes, b))):
        return []
    groups, left, right, at_a, at_b = [], [], [], 0, 0
    a, b = iter(a), iter(b)
    for _ in iter(lambda: at_a < len(full.encode()) or at_a != at_b, False):
        if at_a <= at_b:
            left.append(next(a))
            at_a += len(known.a_bytes[left[-1]])
        else:
            right.append(next(b))
            at_b += len(known.b_bytes[right[-1]])
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    parts = ["the ", "river ", "déjà vu", " ", "\n", "  ", "12345", "don't ", "...", "北京大学", "🙂", "ﬁ", " ", "<|endoftext|>", "</s>", "\t", "Überraschung, ", "x"]
    mixed = ["".join(r.choices(parts, k=r.randrange(1, 400))) for _ in range(60)]
    return [None, "", " ", "  a", "a ", "▁", "a▁b", "word " * 3000, "x" * 5000, "well, " * 400 + "y" * 900 + " end of it. " * 50, *mixed, mixed[0], mixed[1]]


def test_alignment_and_counts(spark, models, texts):
    known = alignment.Tokenizers(*models)
    want = [brute_force(known, t) for t in texts]
    count = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    rows = spark.createDataFrame([(i, t, "l", 1) for i, t in enumerate(texts)], SCHEMA)
    aligned = alignment.align(rows, *models, range_bytes=500)
    assert aligned.columns == ["_row", "doc_id", "n_a", "n_b", "groups", "links"]
    counts = {r._row: r for r in alignment.count_links(aligned, block_rows=7, long_row=300).collect()}
    got = aligned.collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        groups = want[r.doc_id]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), texts[r.doc_id]
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        links = [(a[-1], b[-1]) for a, b in groups]
        assert (counts[r._row].count_sum, counts[r._row].n_best) == (sum(count[x] for x in links), sum(count[x] == most[x[1]] for x in links))


def test_ranges_cover_a_text_once():
    text = b" " + b"some words, and more of them. " * 200 + b"z" * 700 + b" and the end"
    ranges = list(alignment.byte_ranges(text, 300))
    assert len(ranges) > 10
    covered = b"".join(t[s:e] for s, e, t in ranges)
    assert covered == text


def test_joining_fragments_is_associative(models):
    known = alignment.Tokenizers(*models)
    starts, ends, parts = zip(*alignment.byte_ranges(b" " + "Hôtels, cafés and antidisestablishmentarianism are unremarkable 12345678 ".encode() * 30, 90))
    found = list(alignment.fragments(known, list(parts), starts, ends))
    flat, join = alignment.Fragment.join(found), alignment.Fragment.join
    tree = join([join([found[0], join(found[1:5])]), join([join(found[5:7]), join(found[7:])])])
    assert any(f.a_cuts[0] != f.b_cuts[0] or f.a_cuts[-1] < len(f.a) for f in found)  # some are open at an end
    for name in ("a", "b", "a_cuts", "b_cuts"):
        assert getattr(flat, name).tolist() == getattr(tree, name).tolist()


def test_both_encoders_agree(models):
    known, r = alignment.Tokenizers(*models), random.Random(7)
    tokens = [t.decode(errors="ignore").strip() for t in known.a_bytes]
    texts = [" " + "".join(r.choices(tokens, k=r.randrange(1, 6))) for _ in range(20_000)]
    assert [e.ids for e in known.a.encode_batch_fast(texts, add_special_tokens=False)] == [known.fast_a.encode_ordinary(t) for t in texts]


def test_empty_table(spark, models):
    aligned = alignment.align(spark.createDataFrame([], SCHEMA), *models)
    assert aligned.count() == alignment.count_links(aligned).count() == 0


def test_the_slower_encoder_is_loaded_for_very_long_words_only(models):
    known = alignment.Tokenizers(*models)
    list(known.encode([b" a few words", b" <|endoftext|>"]))
    assert "a" not in vars(known)
    assert [same for same, _, _ in known.encode([b" " + b"x" * 6000])] == [True]
    assert "a" in vars(known)


def test_workers_get_few_rows_at_a_time(spark, models, monkeypatch):
    sizes, setting = [], "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, write = spark.conf.get(setting), alignment.saved

    def noted(df, *how):
        sizes.append(int(spark.conf.get(setting)))
        return write(df, *how)

    monkeypatch.setattr(alignment, "saved", noted)
    rows = spark.range(600).selectExpr("id doc_id", "repeat('some words ', 20) text")
    assert alignment.align(rows, *models).count() == 600
    assert sizes[-1] == alignment.BATCH_ROWS < int(before) == int(spark.conf.get(setting))


def test_links_are_packed_without_loss():
    rows = [np.array(x, np.int64) for x in ([], [5 << 32 | 7, (2**31 - 1) << 32 | 2**31 - 1], [1])]
    links, sizes = alignment.unpacked(pa.array([alignment.packed(x) for x in rows], pa.binary()))
    assert links.tolist() == [y for x in rows for y in x.tolist()] and sizes.tolist() == [0, 2, 1]
    many = alignment.packed(np.random.default_rng(3).integers(0, 30_000, 2000) * (2**32 + 1))
    assert len(pa.compress(many, "lz4", asbytes=True)) < 0.6 * len(many)


def test_links_in_any_order_take_little_room():
    r = np.random.default_rng(4)
    links = r.integers(0, 50_000, 300)[r.zipf(1.3, 3000) % 300] << 32 | r.integers(0, 30_000, 3000) % 7
    made = alignment.packed(links)
    assert len(pa.compress(made, "lz4", asbytes=True)) < 0.2 * len(made)
    assert alignment.unpacked(pa.array([made], pa.binary()))[0].tolist() == sorted(links.tolist())


def test_a_digest_is_stored_in_place_of_groups(spark, models, monkeypatch):
    stored, write = [], alignment.saved
    monkeypatch.setattr(alignment, "saved", lambda df, *how: stored.append(write(df, *how)) or stored[-1])
    rows = spark.createDataFrame([(1, "some words"), (2, None), (3, "other words " * 200)], "doc_id long, text string")
    digest = F.sha2(F.col("groups").cast("binary"), 256)
    want = {r.doc_id: r.digest for r in alignment.align(rows, *models, range_bytes=500).select("doc_id", digest.alias("digest")).collect()}
    got = alignment.align(rows, *models, range_bytes=500, groups=digest)
    assert {r.doc_id: r.groups for r in got.collect()} == want
    assert {r.doc_id: r.groups for r in stored[-1].collect()} == want
    assert alignment.count_links(got).count() == 3
