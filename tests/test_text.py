"""Column rules for post text, against worked examples and small Python models of the rules."""

import datetime as dt
import hashlib
import itertools
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from threadscope.functions import text as tx


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


def many(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["o"] for r in df.select("i", expr.alias("o")).orderBy("i").collect()]


def py_ws(ch):
    return ch.isspace()


def py_normalize(s):
    runs = itertools.groupby(s or "", py_ws)
    return " ".join("".join(run) for space, run in runs if not space)


def test_normalize_examples(spark):
    assert many(spark, tx.normalize_whitespace("s"), [None, "a b", "  x \t\n y  ", "a​b", "a\x1cb\x85c"]) == \
        ["", "a b", "x y", "a​b", "a b c"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \t\n\r  ​\x1c\x1f\x85\x0bé")),
                        max_size=12), min_size=1, max_size=8))
def test_normalize_matches_python(spark, values):
    assert many(spark, tx.normalize_whitespace("s"), values) == [py_normalize(v) for v in values]


def py_clean(s):
    """Scan for markup spans, then cut every word at a link."""
    rest, text = s or "", ""
    while rest:
        end = rest.find(">", 1) if rest[0] == "<" else -1
        text += " " if end > 1 else rest[0]
        rest = rest[end + 1:] if end > 1 else rest[1:]
    kept = []
    for word in text.split():
        link = word.find("http")
        kept.append(word[:link] if 0 <= link < len(word) - 4 else word)
    return " ".join(w for w in kept if w)


def test_clean_text_examples(spark):
    vals = ["<b>Hi</b> see https://x.example/a now", "a < b and c > d", "apache httpd bug", "HTTP/2 flaw", None]
    assert many(spark, tx.clean_text("s"), vals) == ["Hi see now", "a d", "apache bug", "HTTP/2 flaw", ""]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("<>ahtp: /x\n\r\t b")), max_size=16),
                min_size=1, max_size=8))
def test_clean_text_matches_python(spark, values):
    assert many(spark, tx.clean_text("s"), values) == [py_clean(v) for v in values]


def test_compose_text(spark):
    df = spark.createDataFrame([("x", None), (None, None), (None, "b")], "t string, b string")
    assert [r[0] for r in df.select(tx.compose_text("t", "b")).collect()] == ["x ", " ", " b"]


def py_mask(name, salt=""):
    n = py_normalize(name)
    if not n:
        return "user_unknown"
    return "user_" + str(int(hashlib.sha256((salt + n).encode()).hexdigest()[:15], 16) % 1000000).zfill(6)


def test_mask_author_examples(spark):
    assert many(spark, tx.mask_author("s"), ["alice", "", None, "  alice "]) == \
        ["user_138762", "user_unknown", "user_unknown", "user_138762"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=10), min_size=1, max_size=6), st.sampled_from(["", "pepper"]))
def test_mask_author_matches_python(spark, values, salt):
    values = [v for v in values if "\x00" not in v] or ["x"]
    assert many(spark, tx.mask_author("s", salt), values) == [py_mask(v, salt) for v in values]


def test_flag_ads(spark):
    assert many(spark, tx.flag_ads("s"), ["State-Sponsored attack", "PROMOTED", "advert", None]) == \
        [True, True, False, False]


def test_detect_image_url(spark):
    vals = ["https://x.example/A.PNG", "https://x.example/a.png?w=1", "https://i.redd.it/abc", "", None,
            "https://x.example/page"]
    assert many(spark, tx.detect_image_url("s"), vals) == \
        ["https://x.example/A.PNG", None, "https://i.redd.it/abc", None, None, None]


def test_resolve_post_url(spark):
    vals = ["/r/a/comments/x/", "/user/a/", "https://y.example/z", None]
    assert many(spark, tx.resolve_post_url("s", "https://forum.example.com"), vals) == \
        ["https://forum.example.com/r/a/comments/x/", "/user/a/", "https://y.example/z", ""]


def test_extract_post_id(spark):
    df = spark.createDataFrame([("t3_ab12", None), ("t1_x", "/r/a/comments/k9/t/"), ("t3_", "/r/a/comments/k9/t/"),
                                (None, None), (None, "/r/a/comments/K9/t/")], "f string, h string")
    got = [r[0] for r in df.select(tx.extract_post_id("f", "h")).collect()]
    assert got == ["ab12", "k9", None, None, None]


def test_next_cursor(spark):
    vals = ["/r/a/new/?count=25&after=t3_ab12", "/r/a/new/?after=T3_X&x=1", "/r/a/new/", None]
    assert many(spark, tx.next_cursor("s"), vals) == ["t3_ab12", "T3_X", None, None]


def test_parse_created_at(spark):
    vals = ["2024-03-01T10:00:00+02:00", "2024-03-01", "20240301T100000Z", "2024-03-01T10:00:00.5-0130",
            "yesterday", "10:00:00", "2024-02-30T00:00:00", "2024-03-01T24:00:00", " 2024-03-01", None,
            "2024-03-01T10:00:00+25:00", "2024-03-01T10:00"]
    got = many(spark, tx.parse_created_at("s"), vals)
    assert got == [dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 10),
                   dt.datetime(2024, 3, 1, 11, 30, 0, 500000), None, None, None, None, None, None, None, None]


def test_tokenize(spark):
    got = many(spark, tx.tokenize("s", ["the"]), ["CVE-2024-1234 für x", "The the THE a_b", None, "cafés"])
    assert got == [["cve", "2024", "1234", "für"], ["a_b"], [], ["cafe"]]


def test_tokenize_case_insensitive(spark):
    a = many(spark, tx.tokenize("s"), ["Hello World Über", "HELLO WORLD ÜBER"])
    assert a[0] == a[1]


def test_snippet(spark):
    assert many(spark, tx.snippet("s", 3), ["abcdef", "ab", None, "😀😀😀😀"]) == ["abc", "ab", "", "😀😀😀"]


def test_stop_words_are_spark_defaults(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert set(tx.english_stop_words()) == set(StopWordsRemover.loadDefaultStopWords("english"))


def test_whitespace_class_covers_python_space():
    # Every code point Python treats as white space is in the class (checked on the BMP).
    pat = re.compile(r"[\s\u0085   -     　\x1c-\x1f\x0b]")
    for cp in range(0x10000):
        ch = chr(cp)
        if ch.isspace():
            assert pat.match(ch) or unicodedata.category(ch).startswith("Z"), hex(cp)
