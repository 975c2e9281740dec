"""Merkle fingerprints: equality, likeness against a plain version, and the places of edits."""

import hashlib
import re

import pytest

from threadscope.llm import merkle

# Invented texts: sections, paragraphs, blanks, no punctuation, other scripts.
TEXTS = ["One. Two, three.\nFour! Five?\n\nSix: seven. \n\n\nEight", "One. Two, three.\nFour! Five?\n\nSix: seven. \n\n\nNine", "One. Two.",
         "Two. One.", None, "", " ", "\n\n", ". . . ", "Ünï. 😀 😀, ço\n", "word " * 5000, "a. " * 3000 + "b"]


def parts(text):
    return [[re.split(merkle.SENTENCE_START, p) for p in re.split(merkle.PARAGRAPH_START, s)]
            for s in re.split(merkle.SECTION_START, text or "")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(text):
    return sha("".join(sha("".join(sha("".join(map(sha, p))) for p in s)) for s in parts(text)))


def plain_likeness(a, b):
    if (a or "") == (b or ""):
        return 1.0
    x, y = ({s for section in parts(t) for p in section for s in p} for t in (a, b))
    total = sum(map(len, x)) + sum(map(len, y))
    return 2 * sum(map(len, x & y)) / total if total else 0.0


@pytest.fixture(scope="module")
def marked(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id int, text string, fingerprint string")
    return merkle.add_fingerprint(docs).cache()


def test_roots(marked):
    rows = marked.withColumn("root", merkle.root("fingerprint")).collect()
    assert [r.root for r in rows] == [plain_root(t) for t in TEXTS]
    assert len({r.fingerprint for r in rows}) == len({t or "" for t in TEXTS})


def test_likeness(marked):
    other = marked.toDF("other_id", "other_text", "other")
    for r in marked.crossJoin(other).withColumn("near", merkle.likeness("fingerprint", "other")).collect():
        assert r.near == pytest.approx(plain_likeness(r.text, r.other_text)), (r.text, r.other_text)


def test_edits_are_located(spark, marked):
    rows = [(1, "Same one. Same two.\nOld here. Kept.\n\nLast part.", "Same one. Same two.\nNew there. Kept.\n\nLast part. More."),
            (2, "Equal.", "Equal."), (3, "", "All new."), (4, "Gone. Stays.", "Stays.")]
    pairs = spark.createDataFrame(rows, "id int, before string, after string")
    pairs = merkle.add_fingerprint(merkle.add_fingerprint(pairs, "before", "old"), "after", "new")
    after = {r[0]: r[2] for r in rows}
    found = [(r.id, after[r.id][r.start: r.end]) for r in merkle.locate_edits(pairs, "id", "old", "new").orderBy("id", "start").collect()]
    assert found == [(1, "New there. "), (1, "Last part. "), (1, "More."), (3, "All new.")]


def test_empty_table(marked):
    assert merkle.add_fingerprint(marked.limit(0)).count() == 0
