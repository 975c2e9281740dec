"""Each operator on small tables with odd rows, against plain Python versions."""

import collections
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from threadscope.llm import (bpe, decontamination, language_model, licenses, near_duplicates, privacy, quality,
                             repeated_passages, sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, score string, hits string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
PROSE = " ".join(f"word{i * 7919 % 1000}" for i in range(400))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: null, empty, blank, copies, near copies, a long text, an id twice, no id, clashing column names."""
    near = PROSE.replace("word0 ", "changed ", 1)
    texts = [None, "", " \n\t", "a", "Ünï ço dé \x00  x", PROSE, PROSE, near, near.upper(), "long " * 40_000, "x\nx\n\nx", "y" * 5000]
    rows = [(i, t, "en", "old", "old") for i, t in enumerate(texts)] + [(3, "a", None, None, None), (None, PROSE, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repetition_measures(docs, nothing):
    assert quality.keep_good(nothing).count() == 0
    assert quality.keep_good(docs).columns == docs.columns
    for r in quality.profile(docs).collect():
        w, text = words(r.text), r.text or ""
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))


def test_benchmark_passages_and_blocks(spark, docs, nothing):
    items = spark.createDataFrame([(1, "WORD0, word919! word838"), (2, None), (3, ""), (4, " ".join(PROSE.split()[50:65])), (4, "a")],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, items).collect() if r.doc_id is not None}
    assert sorted({i for h in found[5].hits for i in h["items"]}) == ["1", "4"]
    first = next(h for h in found[5].hits if h["items"] == ["1"])
    assert found[5].text[first["start"]: first["end"]] == "word0 word919 word838"
    assert [h["items"] for h in found[3].hits] == [["4"]] and not found[0].hits and not found[9].hits
    blocks = decontamination.find_passages(docs, items, block_bytes=40).collect()
    key = lambda r: (r.doc_id or -1, r.text or "", sorted(map(str, r.hits)))
    assert sorted(map(key, blocks)) == sorted(map(key, decontamination.find_passages(docs, items).collect()))
    assert decontamination.remove_contaminated(nothing, items).count() == 0


def test_personal_data(spark, nothing):
    # Invented addresses, numbers and keys.
    text = "mail a.b@x.example.org or +1 (555) 010-9999, ip 10.0.0.1 300.1.1.1, card 4111 1111 1111 1111, password=ab12cd34ef56ab78"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "page 12 of version 2.0")] + [
        (i, f'token = "{hashlib.md5(str(i).encode()).hexdigest()}" on page {i}') for i in range(5, 40)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.redact(docs).collect()}
    assert clean[1] == "mail <email> or <phone>, ip <ip> 300.1.1.1, card <card>, password=<credential>"
    assert clean[2] is None and clean[4] == "page 12 of version 2.0" and clean[7] == 'token = "<credential>" on page 7'
    assert privacy.redact(nothing).count() == 0


def test_numbers_next_to_each_other_are_redacted(spark):
    # Invented numbers.
    texts = {"call +1 (826) 555-4081 190.137.223.204 now": "call <phone> <ip> now",
             "call +1 (208) 555-1177 4111111111111111 now": "call <phone> <card> now",
             "call +1 (208) 555-1177 4111 1111 1111 1111 now": "call <phone> <card> now",
             "call +44 20 7946 0958 10.0.0.1 now": "call <phone> <ip> now",
             "pay 4111 1111 1111 1111 5500-0000-0000-0004 now": "pay <card> <card> now",
             "pay 4111111111111111 27.65.93.188 now": "pay <card> <ip> now"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in privacy.redact(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_bpe_matches_library_and_round_trips(docs, nothing):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.decode_texts(bpe.encode_texts(docs)).collect():
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert r.decoded_text == (r.text or "") == bytes(r.decoded).decode()
    assert bpe.encode_texts(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    groups = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert {(5, 5, True), (6, 5, False), (7, 5, False), (8, 5, False), (None, None, True), (0, 0, True), (1, 1, True)} <= groups
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.where("doc_id = 3").count() == 1 and kept.where("doc_id = 5").count() == 1
    assert near_duplicates.group_near_duplicates(nothing).count() == 0


def test_repeated_passages(docs, nothing):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = collections.Counter(t[i: i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = collections.Counter()
    for doc, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i: i + 200]] > 1:
                gone[i: i + 200] = True
        expected[doc, bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    assert collections.Counter((r.doc_id, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()) == expected
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_common_passage_does_not_crowd_a_bucket(spark, monkeypatch):
    """Invented texts: a passage that all share, too short to repeat alone, and for some a longer one, amid own words."""
    own = lambda i, side: " ".join(hashlib.md5(f"{side}{i}{j}".encode()).hexdigest() for j in range(6))
    texts = [own(i, "a") + PROSE[: 230 + i % 7 if i % 3 == 0 else 120] + own(i, "b") for i in range(400)]
    sort = repeated_passages._sort_bucket

    def sort_few(batches):
        parts = list(batches)
        assert sum(p.num_rows for p in parts) <= 150, "too many suffixes in one bucket"
        yield from sort(iter(parts))

    monkeypatch.setattr(repeated_passages, "BUCKET_ROWS", 30)
    monkeypatch.setattr(repeated_passages, "_sort_bucket", sort_few)
    seen = collections.Counter(t[i: i + 200] for t in texts for i in range(len(t) - 199))
    expected = {}
    for doc, t in enumerate(texts):
        gone = {j for i in range(len(t) - 199) if seen[t[i: i + 200]] > 1 for j in range(i, i + 200)}
        expected[doc] = "".join(c for j, c in enumerate(t) if j not in gone)
    assert 0 < sum(len(expected[i]) < len(t) for i, t in enumerate(texts)) < len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept).decode() for r in repeated_passages.remove_repeats(docs).collect()} == expected


def test_shards_are_even_and_gapless(spark, docs, nothing):
    assert sharding.shard_documents(nothing, 5).count() == 0 and sharding.shard_documents(docs, 3).count() == docs.count()
    same = spark.range(3000).selectExpr("id AS doc_id", "'copy' AS text")
    shards = collections.defaultdict(list)
    for r in sharding.shard_documents(same, 7).collect():
        shards[r.shard].append(r.slot)
    assert len(shards) == 7 and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 3


def test_shards_hold_the_documents_in_slot_order(docs, monkeypatch):
    monkeypatch.setattr(sharding, "PART_BYTES", 20_000)
    out = sharding.shard_documents(docs, 3)
    assert out.columns == [*docs.columns, "shard", "slot"]
    assert collections.Counter(map(tuple, out.select(docs.columns).collect())) == collections.Counter(map(tuple, docs.collect()))
    slots = collections.defaultdict(list)
    for path in out.inputFiles():
        shard = re.search(r"/shard=(\d+)/", path)[1]
        own = pq.ParquetFile(path.removeprefix("file://")).read(columns=["slot"])["slot"].to_pylist()
        assert own == sorted(own)
        slots[shard] += own
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_toxicity_held_out(spark, docs, nothing):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(PROSE.split(), 40)) + (" insultword" if i % 4 == 0 else ""), "en") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(table, labels).where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored]) > 0.97
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score = 0.5").count() == docs.count()
    assert toxicity.score_toxicity(nothing, labels).count() == 0


def test_labels_travel_to_the_texts(spark, docs, capsys):
    """Texts stay where they were read, also when the planner alone would shuffle both sides."""
    labels = spark.createDataFrame([(3, 1), (5, 0), (5, 1), (6, None)], "doc_id long, toxic int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = toxicity.labelled_texts(docs, labels, "doc_id", "text", F.col("lang"))
        texts.explain()
        assert sorted((r["text"], r["toxic"]) for r in texts.collect()) == [("a", 1), ("a", 1), (PROSE, 0), (PROSE, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning" not in capsys.readouterr().out


def test_toxicity_learns_from_every_label(spark):
    """Made-up texts: each toxic word stands in few of the many labelled documents, and all of them become known."""
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(PROSE.split(), 5)) + (f" insult{i // 2 % 1000}" if i % 2 else "") for i in range(13_000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(12_000)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(table, labels).where("doc_id >= 12000").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored]) > 0.93


def test_language_model_is_normalised_and_counts_match(docs, nothing):
    from pyspark.sql import functions as F

    w = {i: words((r.text or "").translate(LOWER)) + ["<end>"] for i, r in enumerate(docs.collect())}
    counts = collections.Counter(x for tokens in w.values() for x in tokens)
    total = sum(counts.values())
    expected = sorted(round(sum(np.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in t), 4) for t in w.values())
    got = language_model.score_texts(docs, F.lit(True)).collect()
    assert sorted(round(r.base_score, 4) for r in got) == expected and all(r.score < 0 and r.train_tokens == total for r in got)
    known = language_model.Symbols.of(np.arange(1000, 1011, dtype=np.uint64) << np.uint64(20))
    model = language_model.initial_model(known, np.arange(known.end + 1, dtype=float))
    model += np.random.default_rng(1).normal(0, 1, model.shape).astype(np.float32)
    every = np.arange(known.end + 1)
    texts = np.column_stack([np.full_like(every, 3), np.full_like(every, 7), every]).ravel()
    third = language_model.log_probabilities(model, known, texts, np.arange(0, len(texts) + 1, 3))[2::3]
    assert np.isclose(np.exp(third).sum(), 1, atol=1e-4)
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_language_model_learns_from_context(spark):
    """Two made-up languages that share no word: the words before a word tell which language follows."""
    from pyspark.sql import functions as F

    rng = np.random.default_rng(5)
    texts = [(i, " ".join(f"{'ab'[i % 2]}{n}" for n in rng.integers(0, 60, 80))) for i in range(1500)]
    table = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    scored = language_model.score_texts(table, F.col("doc_id") % 5 != 0)
    gain = scored.where("doc_id % 5 = 0").agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.15  # a perfect model gains log10(2) = 0.30 a token


def test_frequent_words_are_all_those_above_a_count(spark):
    counts = spark.range(1000).selectExpr("id as word", "id div 10 + 1 as n")
    words, times = language_model.frequent_words(counts, 300)
    assert 200 < len(words) <= 300 and sorted(words) == list(range(1000 - len(words), 1000)) and all(np.diff(times) <= 0)
    assert len(language_model.frequent_words(counts, 2000)[0]) == 1000


def test_licences(docs, nothing):
    recogniser = licenses.Recogniser()
    assert [m["license"] for m in recogniser.licences("Hello there.\nReleased under the MIT License.\nBye.")] == ["MIT"]
    wrapped = "\n\n".join(licenses.SENTENCES[s][0].replace(" and ", "\nand ") for s in ["bsd-grant", "bsd-source", "bsd-binary"])
    assert [m["license"] for m in recogniser.licences(wrapped)] == ["BSD-2-Clause"]
    assert recogniser.licences("Redistribution is not permitted.") == []
    assert licenses.find_licenses(docs).where("size(matches) > 0").count() == 0 and licenses.find_licenses(nothing).count() == 0


def test_common_licences_are_told_apart(spark):
    # Licence texts with invented holders.
    bsd = [licenses.SENTENCES[s][0] for s in ["bsd-grant", "bsd-source", "bsd-binary"]]
    grant = ("This {} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
             "the Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.")
    texts = {
        "BSD-3-Clause": "\n\n".join([*bsd, "3. Neither the name of Example Org nor the names of its\n   contributors may be used to endorse or "
                                    "promote products derived from\n   this software without specific prior written permission."]),
        "BSD-2-Clause": "\n\n".join(bsd),
        "GPL-2.0-or-later": grant.format("program", ";", "General Public License", ";", 2),
        "GPL-3.0-or-later": grant.format("program", ":", "General Public License", ",", 3),
        "LGPL-2.1-or-later": grant.format("library", ";", "Lesser General Public License", ";", 2.1),
        "AGPL-3.0-or-later": grant.format("program", ":", "Affero General Public License", ",", 3),
        "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nPreamble\n\n"
                        + grant.format("program", ":", "General Public License", ",", 3),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy was not distributed",
        "ISC": licenses.SENTENCES["isc-grant"][0],
        "CC0-1.0": "To the extent possible under law, Example Org has waived all copyright and related or neighboring rights to Things.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    recogniser = licenses.Recogniser()
    assert {k: [m["license"] for m in recogniser.licences(t)] for k, t in texts.items()} == {k: [k] for k in texts}
    for name, variants in licenses.SENTENCES.items():
        for sentence in variants:
            assert name in [s for _, _, s in recogniser.sentences(sentence.replace("...", "Example"))], sentence
    own = licenses.find_licenses(spark.createDataFrame([("Use it well.",)], "text string"), sentences={"own": ["Use it well."]},
                                 rules=[("Own", ["own"])])
    assert own.first().matches[0].license == "Own"


def test_short_licence_statements():
    recogniser = licenses.Recogniser()
    statements = {
        "SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: Apache-2.0\nimport os\nrun(): pass": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0-or-later",
        "# Things\n\n## License\nMIT License\nCopyright 2020": "MIT",
        "Distributed under the MIT License.": "MIT",
        "This project is licensed under the MIT license - see the [LICENSE](LICENSE) file for details.": "MIT",
        "Hello. This project is licensed under the MIT license - see the LICENSE file for details. Bye.": "MIT",
        "Released under the Apache License 2.0.": "Apache-2.0",
        "Licensed under CC BY 3.0.": "CC-BY-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "MIT License\n\nCopyright (c) 2020 Example\n\n" + "\n\n".join(licenses.SENTENCES[s][0] for s in ("mit-grant", "mit-condition")): "MIT",
        " *\n" .join(f" * {w}" + " " * 80 for w in licenses.SENTENCES["isc-grant"][0].split()): "ISC",
    }
    assert {t: [m["license"] for m in recogniser.licences(t)] for t in statements} == {t: [x] for t, x in statements.items()}
    for text in ("SPDX-License-Identifier: Example-1.0\n\nMIT", "She studied at MIT.", "See the MIT licence office.", "The license is here.", "MIT"):
        assert recogniser.licences(text) == []


def test_pipeline_keeps_columns(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "not in any text")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "token_ids"] and {r.doc_id for r in out.collect()} == {5, None}
