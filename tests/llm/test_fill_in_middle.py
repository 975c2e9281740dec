"""Fill-in-middle texts against a plain unit-by-unit version, and the way back."""

import hashlib
import re

import pytest

from threadscope.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or h[2] % 100 >= 50 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Invented texts, each under many ids so that every form occurs: null, blank, markers, emoji, a clashing column."""
    texts = [None, "", " \n ", "one", " a  bb\tc \n", "Ünï 😀😀 ço\x1cde \x00 x ", "has <M> inside", "ends with <", "S> starts <P"]
    rows = [(i, texts[i % len(texts)], "old") for i in range(300)] + [(7, "twice", "old"), (None, "no id at all", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, Form string")


def test_equals_plain_version(odd_texts):
    made = fim.fill_in_middle(odd_texts)
    assert made.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    rows = made.withColumn("back", fim.restore("output", "form")).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_long_texts_are_matched_in_stretches():
    text = "".join(f"{' ' * (i % 3)}w{i}" + ("\n" if i % 7 == 0 else "") for i in range(3000)) + "x" * 500 + "  "
    for stretch in (1, 50, 10_000):
        assert fim.unit_ends(text, stretch).tolist() == [m.end() for m in UNIT.finditer(text)]


def test_shares_and_empty_table(spark, odd_texts):
    forms = fim.fill_in_middle(odd_texts.where("text = 'one'"), moved_percent=100, spm_percent=0).select("form").distinct()
    assert [r.form for r in forms.collect()] == ["psm"]
    assert fim.fill_in_middle(odd_texts.limit(0)).count() == 0
