"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

A text is parted into sections (ending at an empty line), paragraphs (ending at a line break) and sentences (ending
at a punctuation mark before a space), without losing a character. A sentence's digest is its SHA-256, and every
other node's digest is the SHA-256 of its children's digests. So two texts are equal when their roots are.

A fingerprint is one string: the root's digest, then the tree with a short label for each sentence, made of the first
digits of its digest and its length. Sections start with a space, paragraphs are parted by "|" and sentences by ".":

    <root> <label>.<label>|<label> <label>...

Two fingerprints tell how alike their texts are (`likeness`) and where one was edited (`locate_edits`), without the texts.

A null text counts as empty; an empty text has one empty sentence. Everything is a column expression or a
DataFrame operation, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECTION_START = r"(?<=\n\n)(?=[^\n])"
PARAGRAPH_START = r"(?<=\n)(?=[^\n])"
SENTENCE_START = r"(?<=[.,;:!?] )(?=[^ ])"

# Hexadecimal digits of a sentence's digest in its label.
LABEL_DIGITS = 10


def _digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def add_fingerprint(docs: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """Append the fingerprint of each text (in place of a column that already has the name `out`)."""
    # Each step is a column of its own, as expressions inside a lambda are not shared.
    sentences = F.transform(
        F.split(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), SECTION_START),
        lambda section: F.transform(F.split(section, PARAGRAPH_START), lambda paragraph: F.transform(
            F.split(paragraph, SENTENCE_START), lambda s: F.struct(F.sha2(s, 256).alias("digest"), F.length(s).alias("chars")))))
    paragraphs = F.transform("__tree", lambda section: F.transform(section, lambda p: _digest(p["digest"])))
    labels = F.transform("__tree", lambda section: F.array_join(F.transform(section, lambda p: F.array_join(F.transform(
        p, lambda s: F.concat(F.substring(s["digest"], 1, LABEL_DIGITS), F.lit("-"), s["chars"].cast("string"))), ".")), "|"))
    root = _digest(F.transform(paragraphs, _digest))
    return (docs.withColumn("__tree", sentences)
            .withColumn(out, F.concat_ws(" ", root, F.array_join(labels, " "))).drop("__tree"))


def root(fingerprint: Column | str) -> Column:
    """The root's digest: equal for equal texts only."""
    return F.substring(fingerprint, 1, 64)


def _branches(fingerprint: Column | str) -> Column:
    return F.substring(fingerprint, 66, 2_147_483_647)


def _chars(labels: Column) -> Column:
    """Characters in all of the labelled sentences."""
    return F.aggregate(labels, F.lit(0).cast("long"), lambda n, label: n + F.substring(label, LABEL_DIGITS + 2, 12).cast("long"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of the two texts' characters that lies in sentences which both have, from 0 to 1 (1 for equal texts).

    Repeated sentences count once.
    """
    mine, other = (F.array_distinct(F.split(_branches(x), "[ |.]")) for x in (a, b))
    both = _chars(mine) + _chars(other)
    return F.when(root(a) == root(b), 1.0).when(both == 0, 0.0).otherwise(2 * _chars(F.array_intersect(mine, other)) / both)


def locate_edits(pairs: DataFrame, id_col: str, before: str, after: str) -> DataFrame:
    """(id, start, end): each sentence of the text behind `after` that the one behind `before` lacks, in characters.

    `before` and `after` name fingerprint columns; ids are unique. The trees are walked from the roots, and only
    branches that the other tree lacks are opened, so equal sections cost one comparison. A sentence that moved out of
    a changed paragraph into another counts as known.
    """
    changed = pairs.where(root(before) != root(after))
    old = changed.select(F.col(id_col).alias("id"), _branches(before).alias("node"))
    new = changed.select(F.col(id_col).alias("id"), _branches(after).alias("node"), F.lit(0).cast("long").alias("start"))
    for mark in (" ", r"\|", r"\."):
        old = old.select("id", F.explode(F.split("node", mark)).alias("node")).distinct()
        size = _chars(F.split("node", "[ |.]"))
        up_to = Window.partitionBy("id", "start").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
        opened = (new.select("id", "start", F.posexplode(F.split("node", mark)).alias("pos", "node")).withColumn("size", size)
                  .select("id", "node", (F.col("start") + F.sum("size").over(up_to) - F.col("size")).alias("start"), "size"))
        new, old = opened.join(old, ["id", "node"], "left_anti"), old.join(opened, ["id", "node"], "left_anti")
    return new.where("size > 0").select(F.col("id").alias(id_col), "start", (F.col("start") + F.col("size")).alias("end"))
