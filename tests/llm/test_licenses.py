"""Licence notices against a plain search, on rows made up for the tests."""

import re

from pyspark.sql import functions as F

from carelake.llm import licenses

SCHEMA = "doc_id long, text string, words string, hash int"
MIT = dict(licenses.NOTICES[-3:])["mit"]
FILLER = "these are words about nothing in particular that go on for a while "


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def found(spark, *texts):
    rows = [(i, t, "w", 1) for i, t in enumerate(texts)]
    return [r for r in licenses.find_notices(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()]


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    texts = [None, "", " .,", "cc", "cc by", "CC-BY cc by, cc\nby! ccby cc é by", "All Rights Reserved. all rights reserved", "general public license " * 3000,
             "The GNU General Public Licence; general_public_license", "İ cc by ÅÄ cc by", "cc by", FILLER * 2000 + "cc by"]
    for row, text in zip(found(spark, *texts), texts):
        words = words_of(text)
        want = []
        for number, (label, phrase) in enumerate(licenses.PHRASES):
            phrase = phrase.split()
            want += [(number, label, i, i + len(phrase), 1.0) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        assert row.n_words == len(words)
        assert [tuple(p) for p in row.places if p.notice < len(licenses.PHRASES)] == want


def test_edited_notices_are_found_and_loose_words_are_not(spark):
    words = MIT.split()
    edited = " ".join(words[:20] + ["kindly", "now"] + words[20:35] + words[38:60] + ["XX"] + words[61:])
    rows = found(
        spark, f"{FILLER}{MIT} {FILLER}", FILLER * 3 + edited, " ".join(words[: len(words) // 2]), " ".join(reversed(words)),
        "released under the mit license", "released under the terms of the license", MIT + " " + MIT)
    labels = [[p.label for p in r.places] for r in rows]
    assert labels == [["mit"], ["mit"], [], [], ["mit"], [], ["mit", "mit"]]
    start = len(FILLER.split())
    assert (rows[0].places[0].start, rows[0].places[0].share) == (start, 1.0)
    assert rows[1].places[0].start == 3 * start and 0.75 < rows[1].places[0].share < 1


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "cc by", "w", 1), (None, "cc by", "w", 1), (1, None, "w", 1), (1, "x", "w", 1)]
    got = licenses.find_notices(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "n_words", "places"]
    assert sorted((str(r.doc_id), r.n_words, len(r.places)) for r in got.collect()) == [("1", 0, 0), ("1", 1, 0), ("None", 2, 1), ("None", 2, 1)]
    assert licenses.find_notices(spark.createDataFrame([], SCHEMA)).count() == 0
    assert got.where(F.size("places") > 1).count() == 0
