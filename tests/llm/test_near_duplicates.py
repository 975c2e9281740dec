"""Near-duplicate groups against comparing every pair, and the work that a common template causes."""

import random

import pytest

from threadscope.llm import near_duplicates as nd


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_comparing_all(texts):
    """The smallest id that links reach, by merging over all pairs; None for a document that has no words."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and group[a] != group[b] and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def edited(rng, words, share):
    return [f"new{rng.randrange(10 ** 6)}" if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def families():
    """Invented texts: chains of small edits, copies of all sizes of difference, templates, and odd rows."""
    rng = random.Random(9)
    texts = [None, "", " \n", "one", "One", "one two three", "x " * 30, "x " * 31]
    for _ in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 60, 300]))]
        chain = words
        for _ in range(6):
            chain = edited(rng, chain, 0.01)
            texts += [" ".join(chain), " ".join(edited(rng, words, rng.choice([0.0, 0.005, 0.02, 0.05])))]
        texts += [" ".join(words[: len(words) * 5 // 6] + [f"own{rng.randrange(10 ** 6)}" for _ in range(len(words) // 6)]) for _ in range(6)]
    return {i * 3 + 1: t for i, t in enumerate(rng.sample(texts, len(texts)))}


@pytest.mark.parametrize("kind", ["long", "string"])
def test_groups_equal_comparing_all(spark, families, kind):
    name = (lambda i: i) if kind == "long" else (lambda i: f"d{i:04d}")
    docs = spark.createDataFrame([(name(i), t) for i, t in families.items()], f"doc_id {kind}, text string")
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in nd.group_near_duplicates(docs).collect()}
    assert found == {name(i): (name(g), len(shingles(families[i]))) for i, g in groups_by_comparing_all(families).items()}


def test_filled_in_templates_do_not_meet(spark, monkeypatch):
    rng = random.Random(5)
    template = [f"t{i}" for i in range(300)]
    rows = [(i, " ".join(template + [f"own{rng.randrange(10 ** 7)}" for _ in range(60)])) for i in range(1500)]
    counts = []
    meetings = nd._meetings
    monkeypatch.setattr(nd, "_meetings", lambda *a: counts.append(meetings(*a).count()) or meetings(*a))
    found = nd.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("kept").count() == 1500
    assert counts and sum(counts) < 10 * len(rows)
