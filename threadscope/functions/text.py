"""Column expressions for post text: whitespace, cleaning, masking, ads, links, tokens.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors and never calls Python per row.
"""

from __future__ import annotations

import os
import zipfile
from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str methods see it: Java's \s misses the
# no-break and other separator spaces and the information separators, so the
# class spells them out. Zero-width space (U+200B) is a format character and is
# deliberately not included.
WS = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"
NOT_WS = r"[^\s\p{Z}\x0b\x1c-\x1f\x85]"

# A token is a run of two or more letters, digits or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Words that mark an entry as promoted content.
AD_MARKERS = ("promoted", "advertisement", "sponsored")

# URL suffixes and hosts that mark a link as an image.
IMAGE_SUFFIXES = (".jpg", ".jpeg", ".png", ".gif", ".webp")
IMAGE_HOSTS = ("i.redd.it/", "preview.redd.it/")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_whitespace(c: Column | str) -> Column:
    """NULL to '', every run of white space to one space, ends trimmed."""
    squeezed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), WS + "+", " ")
    return F.trim(squeezed)


def clean_text(c: Column | str) -> Column:
    """Model-input cleaning: drop markup spans and links, squeeze white space.

    In order: '<...>' spans become a space, 'http' followed by non-space
    characters becomes a space (so words such as 'httpd' go too), CR/LF/tab
    runs become a space, then white space is squeezed and trimmed.
    """
    s = F.coalesce(_col(c), F.lit(""))
    s = F.regexp_replace(s, r"<[^>]+>", " ")
    s = F.regexp_replace(s, "http" + NOT_WS + "+", " ")
    s = F.regexp_replace(s, r"[\r\n\t]+", " ")
    return normalize_whitespace(s)


def compose_text(title: Column | str, body: Column | str) -> Column:
    """Title, one space, body; a NULL part counts as ''."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit("")))


def mask_author(name: Column | str, salt: str = "") -> Column:
    """Stable pseudonym 'user_NNNNNN' from a salted SHA-256, 'user_unknown' when empty.

    The first 15 hex digits of the digest (60 bits, so they fit a bigint) are
    taken modulo one million. A million buckets collide, so masks are not keys.
    """
    n = normalize_whitespace(name)
    digest = F.sha2(F.concat(F.lit(salt), n), 256)
    num = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    masked = F.concat(F.lit("user_"), F.lpad((num % F.lit(1000000)).cast("string"), 6, "0"))
    return F.when(n == F.lit(""), F.lit("user_unknown")).otherwise(masked)


def flag_ads(text: Column | str, markers: Sequence[str] = AD_MARKERS) -> Column:
    """True when the lower-cased text contains any marker, also inside longer words."""
    low = F.lower(F.coalesce(_col(text), F.lit("")))
    cond = F.lit(False)
    for m in markers:
        cond = cond | low.contains(m.lower())
    return cond


def detect_image_url(url: Column | str) -> Column:
    """The URL itself when it points at an image file or image host, else NULL."""
    u = _col(url)
    low = F.lower(u)
    cond = F.lit(False)
    for s in IMAGE_SUFFIXES:
        cond = cond | low.endswith(s)
    for h in IMAGE_HOSTS:
        cond = cond | low.contains(h)
    return F.when(u.isNotNull() & (u != F.lit("")) & cond, u)


def resolve_post_url(href: Column | str, base: str) -> Column:
    """Absolute link: the site root is prefixed to '/r/' links; missing becomes ''."""
    h = _col(href)
    return (F.when(h.isNull(), F.lit(""))
            .when(h.startswith("/r/"), F.concat(F.lit(base.rstrip("/")), h))
            .otherwise(h))


def extract_post_id(fullname: Column | str, comments_href: Column | str) -> Column:
    """Post id from a 't3_' fullname, else from the '/comments/<id>/' link; NULL when neither.

    A bare 't3_' gives NULL and does not fall back to the link.
    """
    fn = _col(fullname)
    from_link = F.nullif(F.regexp_extract(F.coalesce(_col(comments_href), F.lit("")),
                                          r"/comments/([a-z0-9]+)/", 1), F.lit(""))
    return (F.when(fn.startswith("t3_"), F.nullif(F.substring(fn, 4, 1 << 30), F.lit("")))
            .otherwise(from_link))


def next_cursor(href: Column | str) -> Column:
    """The 'after=' value of a pagination link, NULL when absent."""
    return F.nullif(F.regexp_extract(F.coalesce(_col(href), F.lit("")), r"after=([^&]+)", 1), F.lit(""))


def snippet(c: Column | str, n: int) -> Column:
    """First n code points, NULL read as ''."""
    return F.substring(F.coalesce(_col(c), F.lit("")), 1, n)


# ISO-8601 shapes accepted for post times: extended or basic date, optional
# time with an optional 1-6 digit fraction, optional zone.
_EXT = (r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?"
        r"(Z|[+-]\d{2}:\d{2}|[+-]\d{4})?\z")
_BASIC = (r"^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})(\d{2})(?:\.(\d{1,6}))?)?"
          r"(Z|[+-]\d{2}:\d{2}|[+-]\d{4})?\z")


def parse_created_at(raw: Column | str) -> Column:
    """ISO-8601 text to a UTC wall-clock timestamp_ntz; NULL when missing or malformed.

    A value without a zone is taken as UTC and a missing time as midnight.
    Impossible calendar or clock values give NULL.
    """
    r = _col(raw)
    ext = r.rlike(_EXT)
    basic = r.rlike(_BASIC)

    def part(i: int) -> Column:
        return F.when(ext, F.regexp_extract(r, _EXT, i)).otherwise(F.regexp_extract(r, _BASIC, i))

    y, mo, d, h, mi, s, frac, zone = (part(i) for i in range(1, 9))
    has_time = h != F.lit("")
    hh = F.when(has_time, h.cast("int")).otherwise(F.lit(0))
    mm = F.when(has_time, mi.cast("int")).otherwise(F.lit(0))
    ss = F.when(has_time, s.cast("int")).otherwise(F.lit(0))
    micros = F.when(frac == F.lit(""), F.lit(0)).otherwise(F.rpad(frac, 6, "0").cast("int"))
    clock_ok = (hh <= 23) & (mm <= 59) & (ss <= 59)
    seconds = (ss.cast("decimal(16,6)") + (micros.cast("decimal(16,6)") / F.lit(1000000)))
    local = F.try_make_timestamp_ntz(y.cast("int"), mo.cast("int"), d.cast("int"), hh, mm, seconds)

    zdigits = F.regexp_replace(zone, r"[^0-9]", "")
    zh = F.substring(zdigits, 1, 2).cast("int")
    zm = F.substring(zdigits, 3, 2).cast("int")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    has_zone = (zone != F.lit("")) & (zone != F.lit("Z"))
    offset_min = F.when(has_zone, sign * (zh * 60 + zm)).otherwise(F.lit(0))
    zone_ok = ~has_zone | ((zh <= 23) & (zm <= 59))
    utc = F.timestamp_add("MINUTE", -offset_min, local)
    return F.when((ext | basic) & clock_ok & zone_ok, utc)


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark MLlib's default English stop-word list.

    Read from the MLlib jar so it is available without a running session (the
    same list StopWordsRemover.loadDefaultStopWords('english') returns).
    """
    import pyspark

    home = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    jars = os.path.join(home, "jars")
    for name in sorted(os.listdir(jars)) if os.path.isdir(jars) else []:
        if name.startswith("spark-mllib_") and name.endswith(".jar"):
            with zipfile.ZipFile(os.path.join(jars, name)) as z:
                text = z.read("org/apache/spark/ml/feature/stopwords/english.txt").decode("utf-8")
            return tuple(w.strip() for w in text.splitlines() if w.strip())
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def tokenize(text: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """Lower-cased word tokens in text order, repeats kept, stop words removed."""
    toks = raw_tokens(text)
    stop = stop_list(stop_words)
    if not stop:
        return toks
    # A literal IN list becomes a hash-set lookup, so each token costs one probe.
    return F.filter(toks, lambda t: ~t.isin(*stop))


def raw_tokens(text: Column | str) -> Column:
    """All lower-cased word runs of a text, stop words included."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def stop_list(stop_words: Iterable[str] | None = None) -> list[str]:
    return sorted(set(english_stop_words() if stop_words is None else stop_words))


def lower_squeezed(c: Column | str) -> Column:
    """Case- and spacing-insensitive form of a text: lower case, single spaces, trimmed."""
    return normalize_whitespace(F.lower(F.coalesce(_col(c), F.lit(""))))


# ---- the same rules as DuckDB SQL, for reference queries -----------------------------------------

WS_SQL = r"'[\s\p{Z}\x0b\x1c-\x1f\x85]'"
NORMALIZE_SQL = "trim(regexp_replace(coalesce({x}, ''), '[\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x85]+', ' ', 'g'))"
CLEAN_SQL = ("trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce({x}, ''), "
             "'<[^>]+>', ' ', 'g'), 'http[^\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x85]+', ' ', 'g'), "
             "'[\\r\\n\\t]+', ' ', 'g'), '[\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x85]+', ' ', 'g'))")


def stop_words_sql() -> str:
    """The default stop list as a DuckDB list literal."""
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in sorted(set(english_stop_words()))) + "]"


def tokens_sql(x: str) -> str:
    """DuckDB expression with the tokenize rules applied to column `x`."""
    return (f"list_filter(regexp_extract_all(lower(coalesce({x}, '')), '[\\p{{L}}\\p{{N}}_]{{2,}}'), "
            f"lambda t: NOT list_contains({stop_words_sql()}, t))")
