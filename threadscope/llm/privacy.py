"""Personal data in text: fixed patterns, plus credentials found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed patterns. These take a number and
the one next to it as a single match and drop it as too long, so dropped matches are searched for the valid card
and phone numbers in them. Any other word with a digit is a candidate for a credential. Labelers (shape patterns, word lists and the words before
it) vote yes, no or nothing on each candidate. Expectation-maximisation over the counts of all vote
combinations estimates how reliable each labeler is, without labelled data; a logistic classifier on
the candidate's form learns from the resulting probabilities and makes the final decision. Only counts
per combination reach the driver, and there are at most a few thousand combinations.

Null and empty texts hold nothing. Without candidates only the fixed patterns are reported. Offsets
count code points; ends are exclusive. Computed columns take the place of input columns of the same name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone", "credential")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Card numbers as they are printed: in one piece or in the usual groups.
_PRINTED_CARDS = [re.compile(rf"(?<![0-9+]){shape}(?![0-9])") for shape in (
    "[0-9]{13,19}",
    r"(?<![0-9]-)[2-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}\1[0-9]{3}",
    r"(?<![0-9]-)[2-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
    r"(?<![0-9]-)3[0-9]{3}([ -])[0-9]{6}\1[0-9]{4,5}")]
_DIGITS = re.compile("[0-9]+")
_WITH_DIGIT = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
_WORDS_BEFORE = re.compile(r"\S+")

# Words that announce a credential, and words that announce a harmless number.
CREDENTIAL_CUES = frozenset("password passwd pwd passcode pin token secret key apikey api_key access_key credential "
                            "ssn passport iban account contraseña passwort kennwort".split())
HARMLESS_CUES = frozenset("version v page section chapter license licence figure table no nr step level by by-nc".split())
CREDENTIAL_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "pk_", "xoxb-", "xoxp-", "eyJ", "AIza")
_NUMBER = re.compile(r"[0-9]{1,8}(?:[.,:/-][0-9]{1,4})*")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, found from each @ so that long unbroken words cost no more."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def is_card(number: str) -> bool:
    digits = number.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(kind, start, end) of everything that the fixed patterns match, by kind and start, and of too long matches."""
    spans, dropped = [(0, *s) for s in _emails(text)], []
    if not re.search("[0-9]", text):
        return spans, dropped
    for m in _IP.finditer(text):
        if all(len(part) <= 4300 and int(part) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if is_card(m[0]):
            spans.append((2, *m.span()))
        elif len(m[0]) > 13:
            dropped.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        digits = sum(c.isdigit() for c in m[0])
        if 9 <= digits <= 15:
            spans.append((3, *m.span()))
        elif digits > 15:
            dropped.append((3, *m.span()))
    return spans, dropped


def adjoining_numbers(text: str, spans: list[tuple[int, int, int]], dropped: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the valid card and phone numbers within dropped matches."""
    found = []
    for _, low, high in (d for d in dropped if d[0] == 2):
        done = low
        for first in _DIGITS.finditer(text, low, high):
            if first.start() >= done:
                printed = (shape.match(text, first.start(), high) for shape in _PRINTED_CARDS)
                card = next((m for m in printed if m and is_card(m[0])), None)
                if card:
                    found.append((2, *card.span()))
                    done = card.end()
    others = {s for k, s, _ in [*spans, *found] if k in (1, 2)}
    for _, low, high in (d for d in dropped if d[0] == 3):
        # A phone number ends before the next address or card. Those of +1 and +7 have 11 digits, others up to 15.
        digits, end = 0, None
        for m in _DIGITS.finditer(text, low, high):
            digits += len(m[0])
            if digits > 15 or m.start() in others and m.start() > low + 1:
                break
            if digits >= 9:
                end = m.end()
            if digits == 11 and text[low + 1] in "17":
                break
        if end:
            found.append((3, low, end))
    return sorted(found)


def number_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """What the fixed patterns match, and what they miss next to other numbers."""
    spans, dropped = pattern_spans(text)
    return spans, adjoining_numbers(text, spans, dropped) if dropped else []


def _vote(yes: bool, no: bool) -> str:
    return "y" if yes else "n" if no else "-"


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, str]]:
    """(start, end, signature) of words with a digit outside the taken spans.

    The signature holds one vote per labeler, then the form that the classifier sees.
    """
    taken = sorted((s, e) for _, s, e in taken)
    k = 0
    for m in _WITH_DIGIT.finditer(text):
        start, end = m.span()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k < len(taken) and taken[k][0] < end:
            continue
        name, sign, value = m[0].rpartition("=")
        if not sign:
            name, sign, value = m[0].rpartition(":")
        if not any(c.isdigit() for c in value):
            name, value = "", m[0]
        core = value.strip("\"'`.,;:!?()[]{}<>")
        if not core:
            continue
        start = end - len(value) + value.index(core)
        before = _WORDS_BEFORE.findall(text, max(0, m.start() - 40), m.start())[-2:]
        near = {w.strip("\"'.,;:=!?()").lower() for w in [name, *before]}
        digits = sum(c.isdigit() for c in core)
        letters = sum(c.isalpha() for c in core)
        varied = len(set(core))
        votes = (_vote(len(core) >= 12 and digits >= 2 and letters >= 2, _NUMBER.fullmatch(core) is not None),
                 _vote(core.startswith(CREDENTIAL_STARTS), bool(near & HARMLESS_CUES)),
                 _vote(bool(near & CREDENTIAL_CUES), not name and "=" not in before),
                 _vote(digits >= 9, digits <= 2),
                 _vote(len(core) >= 16 and varied >= 9, len(core) < 8))
        form = (min(9, len(core) // 4), 4 * digits // len(core), int(core.isupper()), int(core.islower()), min(4, varied // 4))
        yield start, start + len(core), "".join(votes) + "".join(map(str, form))


def _form_features(signatures: list[str]) -> np.ndarray:
    form = np.array([[int(c) for c in s[5:]] for s in signatures], float)
    return np.column_stack([np.ones(len(form)), form / [9, 4, 1, 1, 4], form[:, 0] * form[:, 1] / 36])


def label_probabilities(signatures: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation: the probability that each vote combination marks a credential."""
    votes = np.array([["-yn".index(c) for c in s[:5]] for s in signatures])
    lead = (votes == 1).sum(1) - (votes == 2).sum(1)
    p = 1 / (1 + np.exp(-2.0 * lead))
    for _ in range(rounds):
        likelihood = np.log(np.array([counts @ p + 1, counts @ (1 - p) + 1]))[:, None].repeat(len(p), 1)
        for labeler in votes.T:
            for side, weight in enumerate((counts * p, counts * (1 - p))):
                # One imagined agreeing vote per side keeps "yes" from changing its meaning.
                seen = np.bincount(labeler, weight, 3) + (1, 2 - side, 1 + side)
                likelihood[side] += np.log(seen / seen.sum())[labeler]
        p = 1 / (1 + np.exp(np.clip(likelihood[1] - likelihood[0], -500, 500)))
    return p


def fit_classifier(signatures: list[str], counts: np.ndarray, steps: int = 30) -> frozenset[str]:
    """The signatures that a logistic classifier on the form, trained on the label probabilities, accepts."""
    if not signatures:
        return frozenset()
    target = label_probabilities(signatures, counts)
    x, weight = _form_features(signatures), counts / counts.sum()
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x.T * (weight * p * (1 - p))) @ x + 1e-4 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (weight * (target - p)) - 1e-4 * w)
    accepted = x @ w > 0
    return frozenset(s for s, yes in zip(signatures, accepted) if yes)


def learn_credentials(docs: DataFrame, text_col: str = "text") -> frozenset[str]:
    """Signatures of credentials, learnt from the counts over all texts."""
    def count(texts: pa.Array) -> list:
        seen = Counter(s for t in texts.to_pylist() if t for _, _, s in candidates(t, [x for found in number_spans(t) for x in found]))
        rows = [list(seen.items())] + [[]] * (len(texts) - 1)
        return [pa.array(rows, pa.map_(pa.string(), pa.int64()))]

    seen = map_texts(docs, text_col, "seen map<string, bigint>", count, []).select(F.explode("seen").alias("signature", "n"))
    totals = seen.groupBy("signature").agg(F.sum("n").alias("n")).orderBy("signature").collect()
    return fit_classifier([r.signature for r in totals], np.array([r.n for r in totals], float))


_SPANS = "spans array<struct<kind: string, start: bigint, end: bigint, fixed: boolean>>"
_SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fixed", pa.bool_())]))


def _all_spans(text: str | None, accepted: frozenset[str]) -> list[tuple[int, int, int, bool]]:
    fixed, more = number_spans(text or "")
    secret = [(4, s, e) for s, e, signature in candidates(text or "", fixed + more) if signature in accepted]
    return sorted([(*x, True) for x in fixed] + [(*x, False) for x in more + secret])


def find_personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append `spans`: kind, start and end of all personal data, by kind and start.

    `fixed` tells whether a fixed pattern matches exactly this span.
    """
    accepted = learn_credentials(docs, text_col)

    def find(texts: pa.Array) -> list:
        return [pa.array([[{"kind": KINDS[k], "start": s, "end": e, "fixed": f} for k, s, e, f in _all_spans(t, accepted)]
                          for t in texts.to_pylist()], _SPANS_TYPE)]

    return map_texts(docs, text_col, _SPANS, find, keep)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with each piece of personal data replaced by its kind in angle brackets."""
    accepted = learn_credentials(docs, text_col)

    def hide(text: str | None) -> str | None:
        if text is None:
            return None
        parts, done = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e, _ in _all_spans(text, accepted)):
            if start >= done:
                parts += [text[done:start], f"<{KINDS[kind]}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    hidden = map_texts(docs, text_col, f"`{text_col}` string", lambda t: [pa.array(map(hide, t.to_pylist()), pa.string())])
    return hidden.select(docs.columns)


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """For every document: counts per kind, and the spans as kind:start:end."""
    found = find_personal_data(spark.read.parquet(f"{base}/documents.parquet"), keep=["doc_id"])
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("spans", lambda s: s["fixed"])
    count = lambda kind: F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
                        F.sha2(named(fixed), 256).alias("base_sha256"), named("spans").alias("spans"))
