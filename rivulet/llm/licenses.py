"""Finding licence texts and notices by matching template markup.

A template is licence wording with markup: ``<<optional>> ... <<end>>`` encloses
words that may be missing, ``<<either A|B>>`` stands for one of several
wordings, and ``<<any N>>`` for up to N words of any kind, such as names and
years. It is compiled into an automaton over words that
accepts exactly the texts with its mandatory wording. All states are bits of one
number, so a word advances every possible reading at once.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text import text_blocks
from rivulet.sources.tables import load

#: ASCII letters lower-cased; every ASCII character but letters and digits becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Phrases that count wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE <<any 8>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: <<optional>>1.<<end>> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <<optional>>2.<<end>> Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<any 12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""

#: How a notice leads up to the name of a licence.
NOTICE = "<<either under|license|licence|subject to>> <<any 6>> "

#: What may stand between the name of a GNU licence and its version.
PUBLISHED = """ <<optional>>as published by the Free Software Foundation<<end>> <<optional>>either<<end>>
 <<optional>><<either LGPL|AGPL>><<end>> """

#: Conditions of the Creative Commons licences, and how their names write them out.
CONDITIONS = {"nc": "<<either NonCommercial|Non-Commercial>>", "sa": "<<either ShareAlike|Share-Alike>>",
              "nd": "<<either NoDerivatives|NoDerivs|No-Derivatives|No-Derivs|No Derivative Works>>"}


def creative_commons() -> list[tuple[str, str]]:
    """Notices of the six Creative Commons licences, with and without a version, written out and in short."""
    found = []
    for conditions in ([], ["sa"], ["nc"], ["nd"], ["nc", "sa"], ["nc", "nd"]):
        label = "-".join(["cc-by", *conditions])
        name = f"{NOTICE} Creative Commons Attribution {' '.join(CONDITIONS[c] for c in conditions)} "
        found.append((label, name + "<<either License|Licence>>"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found.append((f"{label}-{version}", f"{name} <<optional>><<either License|Licence>><<end>> "
                                                f"<<optional>><<either version|v>><<end>> {version}"))
            found.append((f"{label}-{version}", f"{NOTICE} {label} {version}"))
    return found


#: Licence texts and the notices by which files and pages refer to them.
TEMPLATES = [
    ("mit", """<<optional>>The<<end>> <<optional>>MIT License<<end>> <<optional>>Copyright <<any 12>><<end>> Permission is
     hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
     (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
     copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
     whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
     permission notice <<optional>>(including the next paragraph)<<end>> shall be included in all copies or substantial
     portions of the Software. """ + WARRANTY),
    ("mit", "<<optional>>is<<end>> released under the <<optional>>terms of the<<end>> MIT License"),
    ("mit", "licensed under the <<optional>>terms of the<<end>> MIT License"),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-2-clause", BSD_GRANT + " " + BSD_DISCLAIMER),
    ("bsd-3-clause", BSD_GRANT + """ <<optional>>3.<<end>> Neither the name of <<any 12>> nor the names of its contributors
     may be used to endorse or promote products derived from this software without specific prior written permission. """
     + BSD_DISCLAIMER),
    ("apache-2.0", """licensed under the Apache License, Version 2.0 <<optional>>(the "License"); you may not use this file
     except in compliance with the License.<<end>>"""),
    ("gpl-2.0", "licensed under the <<optional>>terms of the<<end>> <<optional>>GNU<<end>> General Public License, version 2"),
    ("gpl-3.0", "licensed under the <<optional>>terms of the<<end>> <<optional>>GNU<<end>> General Public License, version 3"),
    ("gpl", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
     Public License as published by the Free Software Foundation; either version <<any 3>> of the License, or (at your
     option) any later version."""),
    ("lgpl", NOTICE + "GNU <<either Lesser|Library>> General Public License"),
    ("lgpl", NOTICE + "LGPL"),
    ("lgpl-2.0", NOTICE + "GNU Library General Public License" + PUBLISHED + "version 2"),
    ("lgpl-2.1", NOTICE + "GNU Lesser General Public License" + PUBLISHED + "<<either version 2.1|v2.1|2.1>>"),
    ("lgpl-3.0", NOTICE + "GNU Lesser General Public License" + PUBLISHED + "<<either version 3|v3|3.0>>"),
    ("agpl", NOTICE + "GNU Affero General Public License"),
    ("agpl", NOTICE + "AGPL"),
    ("agpl-3.0", NOTICE + "GNU Affero General Public License" + PUBLISHED + "<<either version 3|v3|3.0>>"),
    ("mpl-2.0", NOTICE + "Mozilla Public License <<optional>><<either version|v>><<end>> 2.0"),
    ("mpl-2.0", NOTICE + "MPL 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("unlicense", NOTICE + "Unlicense"),
    ("cc0-1.0", """To the extent possible under law, <<any 20>> waived all copyright and related or neighboring rights
     to"""),
    ("cc0-1.0", NOTICE + "CC0"),
    ("cc0-1.0", NOTICE + "Creative Commons Zero"),
    *creative_commons(),
]


def normal_words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(WORD_BYTES).split()


class Automaton:
    """One compiled template.

    State i waits for the template's i-th word. ``jumps`` lead past optional
    regions, and past words of any kind that need not be there.
    """

    def __init__(self, template: str):
        self.on: dict[bytes, int] = {}
        self.any = 0
        self.jumps: list[tuple[int, int]] = []
        open_at: list[int] = []
        runs, run, state = [], [], 0
        for markup, text in re.findall(r"<<(.*?)>>|([^<]+)", template):
            if markup:
                runs.append(run)
                run = []
            if markup == "optional":
                open_at.append(state)
            elif markup == "end":
                self.jumps.append((open_at.pop(), state))
            elif markup.startswith("either "):
                first, ends = state, []
                for choice in markup.removeprefix("either ").split("|"):
                    if ends:
                        state += 1  # or the end of one wording would be the start of the next
                        self.jumps.append((first, state))
                    for word in normal_words(choice.encode()):
                        self.on[word] = self.on.get(word, 0) | 1 << state
                        state += 1
                    ends.append(state)
                self.jumps += [(end, state) for end in ends[:-1]]
            elif markup:
                count = int(markup.split()[1])
                self.any |= ((1 << count) - 1) << state
                self.jumps += [(state + i, state + count) for i in range(count)]
                state += count
            for word in normal_words(text.encode()):
                self.on[word] = self.on.get(word, 0) | 1 << state
                state += 1
                if not open_at:
                    run.append(word)
        self.jumps.sort()
        self.accept = 1 << state
        #: The longest stretch of mandatory words; a text without it can't match.
        self.anchor = b" " + b"".join(word + b" " for word in max([*runs, run], key=len))
        self.start = self.closed(1)

    def closed(self, states: int) -> int:
        for start, end in self.jumps:
            if states >> start & 1:
                states |= 1 << end
        return states

    def accepts(self, found: list[bytes]) -> bool:
        """Whether the template occurs anywhere among these words."""
        states = self.start
        for word in found:
            moved = (states & (self.on.get(word, 0) | self.any)) << 1
            states = self.start | (self.closed(moved) if moved else 0)
            if states & self.accept:
                return True
        return False


def phrase_places(joined: bytes, phrase: bytes) -> list[int]:
    """The word numbers at which ``phrase`` starts in words joined, and enclosed, by spaces."""
    places, word, last, at = [], 0, 0, joined.find(phrase)
    while at >= 0:
        word += joined.count(b" ", last, at)
        places.append(word)
        last, at = at, joined.find(phrase, at + 1)
    return places


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence labels of every whole text.

    Returns ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and
    ``last_word`` (number of places of the phrases in ``PHRASES``, and the
    smallest and largest word they start at, from 0, null without one);
    ``base_labels`` and ``labels`` (of the phrases; with those of matching
    templates; sorted and joined by commas); ``score``: 1 when a template
    matches, 0.5 for phrases alone, else 0. A null text is empty.
    """
    wanted = TEMPLATES if templates is None else templates

    def run(batches):
        automata = [(label, Automaton(t)) for label, t in wanted]
        phrases = [(b" " + p.encode() + b" ", label) for p, label in PHRASES.items()]
        for rows, texts in text_blocks(batches):
            out = []
            for t in texts:
                found = normal_words(t)
                joined = b" " + b" ".join(found) + b" "
                places, base = [], set()
                for phrase, label in phrases:
                    if phrase in joined:
                        places += phrase_places(joined, phrase)
                        base.add(label)
                more = {label for label, a in automata if a.anchor in joined and a.accepts(found)}
                out.append((len(found), len(places), min(places, default=None), max(places, default=None),
                            ",".join(sorted(base)), ",".join(sorted(base | more)), 1.0 if more else 0.5 if base else 0.0))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], [
                "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
             "labels string, score double")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of the ``documents`` table."""
    return scan_licenses(load(spark, folder, "documents"))
