"""Licence statements in text, recognised sentence by sentence.

Each known licence sentence has an identifier. A text's sentences are normalised (lower-case letters and
digits, single spaces) and mapped to identifiers, and the sequence of identifiers is matched against each
licence's rule: an ordered list of sentences. A rule matches where its sentences follow each other in the text,
with nothing but unknown sentences between them. The longest rule at a place wins, so a full licence text is
reported once and not as its parts. Both tables are parameters. A known sentence ends at the first of `.!?;:` that a
space follows, and "..." in it stands for any words, such as a holder's name. Short statements count too: one-line
notices ("Released under the MIT License."), with or without a pointer to the licence file, titles on a line of their
own, and SPDX tags.

Null and empty texts state no licence. Licences named more than once are listed once per place in
`matches`. Computed columns take the place of input columns of the same name.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.texts import map_texts

# Licence sentences by identifier.
SENTENCES = {
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                  "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                  "permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                      "of the Software."],
    "apache-2-notice": ["Licensed under the Apache License, Version 2.0.",
                        "Licensed under the Apache License, Version 2.0 (the \"License\");"],
    "apache-2-use": ["you may not use this file except in compliance with the License."],
    "free-program": ["This program is free software:", "This program is free software;"],
    "free-library": ["This library is free software:", "This library is free software;"],
    "gpl-2-terms": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
                    "Free Software Foundation;"],
    "gpl-2-only-terms": ["you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
                         "published by the Free Software Foundation."],
    "gpl-3-terms": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
                    "Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "lgpl-terms": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                   "the Free Software Foundation;"],
    "lgpl-3-terms": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
                     "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "agpl-3-terms": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
                     "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "2-or-later": ["either version 2 of the License, or (at your option) any later version."],
    "2.1-or-later": ["either version 2.1 of the License, or (at your option) any later version."],
    "3-or-later": ["either version 3 of the License, or (at your option) any later version."],
    "gpl-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
                     "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"],
    "mpl-2-terms": ["This Source Code Form is subject to the terms of the Mozilla Public License, v."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies.",
                  "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
    "unlicense-terms": ["Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
                        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
    "cc0-dedication": ["To the extent possible under law, ... has waived all copyright and related or neighboring rights to"],
    "apache-2-title": ["Apache License Version 2.0, January 2004", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "gpl-2-title": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "gpl-3-title": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "lgpl-2.1-title": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "lgpl-3-title": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "agpl-3-title": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "mpl-2-title": ["Mozilla Public License Version 2.0"],
    "cc0-title": ["CC0 1.0 Universal"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                  "following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                   "disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                   "following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-advertising": ["All advertising materials mentioning features or use of this software must display the following acknowledgement:"],
    "bsd-names": ["Neither the name of ... may be used to endorse or promote products derived from this software without specific prior "
                  "written permission.",
                  "nor the names of its contributors may be used to endorse or promote products derived from this software without "
                  "specific prior written permission.",
                  "The name of ... may not be used to endorse or promote products derived from this software without specific prior "
                  "written permission."],
}

# Names by which notices and titles call a licence.
NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)", "MIT"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache Software License 2.0", "Apache 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
}
# The Creative Commons licences: terms by their short form.
_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
          "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
NAMES |= {f"CC-{short}-{version}": [f"{name}{more}" for name in (f"CC {short} {version}", f"CC-{short}-{version}", f"Creative Commons {terms} {version}")
                                    for more in ("", " License", " International License", " Unported License")]
          for short, terms in _TERMS.items() for version in ("2.0", "2.5", "3.0", "4.0")}

_THINGS = ["", *(f"This {thing} is " for thing in ("work", "project", "software", "code", "library", "package", "program", "file"))]
_NOTICES = [f"{thing}{verb} under {the}" for thing in _THINGS for verb in ("licensed", "released", "distributed", "available") for the in ("", "the ", "a ")]

# Ordered sentences that state a licence.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-notice", "apache-2-use"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("Apache-2.0", ["apache-2-title", "apache-2-notice"]),
    ("Apache-2.0", ["apache-2-title", "apache-2-notice", "apache-2-use"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("MPL-2.0", ["mpl-2-title", "mpl-2-terms"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Unlicense", ["unlicense-grant", "unlicense-terms"]),
    ("CC0-1.0", ["cc0-dedication"]),
    ("CC0-1.0", ["cc0-title"]),
]

# The GNU licences: a file's grant, with or without the sentences around it, and the licence's own text, which quotes it.
for _licence, _title, _free, _terms in [
        ("GPL-2.0", "gpl-2-title", "free-program", ["gpl-2-terms", "2-or-later"]),
        ("GPL-3.0", "gpl-3-title", "free-program", ["gpl-3-terms"]),
        ("GPL-3.0", "gpl-3-title", "free-program", ["gpl-2-terms", "3-or-later"]),
        ("LGPL-2.1", "lgpl-2.1-title", "free-library", ["lgpl-terms", "2.1-or-later"]),
        ("LGPL-3.0", "lgpl-3-title", "free-program", ["lgpl-3-terms"]),
        ("LGPL-3.0", "lgpl-3-title", "free-library", ["lgpl-terms", "3-or-later"]),
        ("AGPL-3.0", "agpl-3-title", "free-program", ["agpl-3-terms"])]:
    for _grant in (_terms, [_free, *_terms], [*_terms, "gpl-warranty"], [_free, *_terms, "gpl-warranty"]):
        RULES += [(f"{_licence}-or-later", _grant), (f"{_licence}-only", [_title, *_grant])]
    RULES.append((f"{_licence}-only", [_title]))
RULES += [("GPL-2.0-only", [*before, "gpl-2-only-terms", *after]) for before in ([], ["free-program"]) for after in ([], ["gpl-warranty"])]

# A tag's colon does not end its sentence.
_SENTENCE = re.compile(r"\S(?:[^.!?;:\n]|[.!?;:](?!\s|$)|(?<=License-Identifier):|\n(?!\s*\n))*+[.!?;:]?")
_LINE = re.compile(r"\S[^\n]*")
_WORD = re.compile(r"[^\W_]+")
# Where a notice ends by pointing to the licence's text.
_POINTER = re.compile(r" see (?:the )?(?:[^ ]+ ){1,12}for (?:more |further |full |the )*(?:details|information|terms|text)$")


def normalise(sentence: str) -> str:
    return " ".join(_WORD.findall(sentence.lower()))


def _add_short_statements() -> None:
    """Notices, titles and tags of every named licence; a title goes before any other statement of its licence."""
    known = {normalise(s) for variants in SENTENCES.values() for s in variants}

    def add(name: str, variants: list[str]) -> bool:
        new = list({normalise(v): v for v in variants if normalise(v) not in known}.values())
        known.update(map(normalise, new))
        if new:
            SENTENCES[name] = new
        return bool(new)

    stated = sorted({licence for licence, _ in RULES} | set(NAMES))
    for licence in stated:
        if add(f"tag {licence}", [f"SPDX-License-Identifier: {licence}"]):
            RULES.append((licence, [f"tag {licence}"]))
    for licence, names in NAMES.items():
        if add(f"notice {licence}", [f"{notice}{name}." for notice in _NOTICES for name in names]):
            RULES.append((licence, [f"notice {licence}"]))
    for licence, names in NAMES.items():
        if add(f"title {licence}", [f"{the}{name}" for name in names if "License" in name for the in ("", "The ")]):
            RULES.extend([(licence, [f"title {licence}", *steps]) for other, steps in RULES if other == licence])
            RULES.append((licence, [f"title {licence}"]))


_add_short_statements()


class Recogniser:
    """Known sentences and rules, ready for matching."""

    def __init__(self, sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES):
        self.ids = {normalise(s): i for i, variants in sentences.items() for s in variants if "..." not in s}
        self.open = [(*map(normalise, s.split("...", 1)), i) for i, variants in sentences.items() for s in variants if "..." in s]
        self.rules: dict[str, list[tuple[str, list[str]]]] = {}
        for rule in sorted(rules, key=lambda r: -len(r[1])):
            self.rules.setdefault(rule[1][0], []).append(rule)

    def known(self, sentence: str) -> str | None:
        """The sentence's identifier."""
        words = normalise(sentence)
        if " see " in words:
            words = _POINTER.sub("", words)
        return self.ids.get(words) or next((i for head, tail, i in self.open if words.startswith(head) and tail in words[len(head):]), None)

    def sentences(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, identifier) of the known sentences; they may be wrapped over lines or stand on their own line."""
        found = []
        for m in _SENTENCE.finditer(text):
            known = self.known(m[0])
            if known:
                found.append((*m.span(), known))
            elif "\n" in m[0]:
                for line in _LINE.finditer(text, *m.span()):
                    known = self.known(line[0])
                    if known:
                        found.append((*line.span(), known))
        return found

    def licences(self, text: str) -> list[dict]:
        """License, start and end of every rule match, from left to right."""
        found, matches, i = self.sentences(text), [], 0
        while i < len(found):
            for licence, steps in self.rules.get(found[i][2], []):
                if [s for _, _, s in found[i: i + len(steps)]] == steps:
                    matches.append({"license": licence, "start": found[i][0], "end": found[i + len(steps) - 1][1]})
                    i += len(steps) - 1
                    break
            i += 1
        return matches


_MATCHES = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_licenses(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                  sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Append `matches`: each licence statement with its character offsets."""
    recogniser = Recogniser(sentences, rules)

    def find(texts: pa.Array) -> list:
        return [pa.array([recogniser.licences(t or "") for t in texts.to_pylist()], _MATCHES)]

    return map_texts(docs, text_col, "matches array<struct<license: string, start: bigint, end: bigint>>", find, keep)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licences that each document states, and where."""
    found = find_licenses(spark.read.parquet(f"{base}/documents.parquet"), keep=["doc_id"])
    return found.select("doc_id", F.array_sort(F.array_distinct("matches.license")).alias("licenses"), "matches")
