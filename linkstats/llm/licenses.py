"""Recognising licence statements and notices by templates.

A template is the licence's wording with markup: words in ``[...]`` may be left
out, and ``{n}`` stands for up to ``n`` words of anyone's choice, such as a
name. Each template becomes an automaton over words that accepts a passage only
if all its other words stand there exactly, apart from case and punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.corpus import each_text, pieces, plain_words, read_table

#: Phrases that name a licence family wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of {12} and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
[(including the next paragraph)] shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {12} BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

#: The BSD licences share their first two conditions and the disclaimer; what stands between tells them apart.
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
BSD_ADVERTISING = """[3.] All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by {16} """
BSD_NAMES = """[3.] [4.] Neither the name of {12} nor the names of [its] contributors may be used to endorse or promote products
derived from this software without specific prior written permission. """
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY {12} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {12} BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: The notice of the GNU licences, which differ in one word.
NOTICE = "you can redistribute it and or modify it under the terms of the GNU {}general public license as published by the free software foundation"

#: Wording of common licence statements and notices.
TEMPLATES = (
    ("mit", "released under the [terms of the] MIT license"),
    ("mit", "licensed under the [terms of the] MIT license"),
    ("mit", MIT),
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("gpl-2.0", "licensed under the GNU General Public License, [version] 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, [version] 3"),
    ("gpl", NOTICE.format("")),
    ("lgpl", NOTICE.format("lesser ")),
    ("lgpl", NOTICE.format("library ")),
    ("agpl", NOTICE.format("affero ")),
    ("lgpl", "licensed under the GNU lesser general public license"),
    ("agpl", "licensed under the GNU affero general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-2.0", "licensed under the Mozilla Public License, [version] [v.] 2.0"),
    ("cc-by-4.0", "licensed under [a] CC BY 4.0 [international]"),
    ("cc-by-sa-4.0", "licensed under [a] CC BY SA 4.0 [international]"),
    ("cc-by-nc-4.0", "licensed under [a] CC BY NC 4.0 [international]"),
    ("cc-by-nc-sa-4.0", "licensed under [a] CC BY NC SA 4.0 [international]"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4.0 [international] license"),
    ("bsd-2-clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("bsd-3-clause", BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
    ("bsd-4-clause", BSD_CONDITIONS + BSD_ADVERTISING + BSD_NAMES + BSD_DISCLAIMER),
    ("bsd", "licensed under the {2} BSD license"),
    ("reserved", "copyright [c] {8} all rights reserved"),
)


class Template:
    """A word automaton. State ``i`` waits for the word ``steps[i]``, or for any word where that is ``None``.

    ``skips[i]`` is a state that may be entered instead of ``i`` without a word.
    """

    def __init__(self, markup: str):
        self.steps: list[bytes | None] = []
        self.skips: dict[int, int] = {}
        for optional, free, plain in re.findall(r"\[([^]]*)\]|\{(\d+)\}|([^][{}]+)", markup):
            start = len(self.steps)
            if free:
                self.steps += [None] * int(free)
                self.skips |= {i: len(self.steps) for i in range(start, len(self.steps))}
            else:
                self.steps += plain_words((optional or plain).encode()).split()
                if optional:
                    self.skips[start] = len(self.steps)
        fixed = next((i for i, step in enumerate(self.steps) if step is None or i in self.skips), len(self.steps))
        if not fixed:
            raise ValueError(f"a template must begin with a fixed word: {markup}")
        #: The wording up to the first markup, by which places worth a closer look are found.
        self.opening = b" %b " % b" ".join(self.steps[:fixed])

    def _reach(self, state: int) -> Iterator[int]:
        yield state
        while state in self.skips:
            state = self.skips[state]
            yield state

    def end(self, text: bytes, at: int) -> int:
        """Where the shortest accepted passage ends that begins at a space of a text of spaced words, or -1."""
        states = set(self._reach(0))
        while states and (stop := text.find(b" ", at + 1)) >= 0:
            word = text[at + 1 : stop]
            states = {x for i in states if self.steps[i] is None or self.steps[i] == word for x in self._reach(i + 1)}
            if len(self.steps) in states:
                return stop
            at = stop
        return -1


def places(text: bytes, phrase: bytes) -> list[int]:
    """Where a phrase begins in a text of spaced words, overlapping places included."""
    found, at = [], text.find(phrase)
    while at >= 0:
        found.append(at)
        at = text.find(phrase, at + 1)
    return found


class Scanner:
    def __init__(self, phrases: dict[str, str], templates: tuple[tuple[str, str], ...]):
        self.phrases = [(plain_words(phrase.encode()), label) for phrase, label in phrases.items()]
        self.templates = [(Template(markup), label) for label, markup in templates]

    def scan(self, text: bytes) -> tuple:
        """Words; places of phrases; the first and last word at which one starts; labels of phrases; all labels; share of words in accepted wording."""
        plain = plain_words(text)
        n_words = max(0, plain.count(b" ") - 1)
        found = [(at, phrase, label) for phrase, label in self.phrases for at in places(plain, phrase)]
        base = {label for *_, label in found}
        covered = [(at, at + len(phrase) - 1) for at, phrase, _ in found]
        labels = set(base)
        for template, label in self.templates:
            for at in places(plain, template.opening):
                if (stop := template.end(plain, at)) >= 0:
                    labels.add(label)
                    covered.append((at, stop))
        inside, reached = 0, -1
        for start, stop in sorted(covered):
            if stop > reached:
                inside += plain.count(b" ", max(start, reached), stop)
                reached = stop
        starts = [at for at, *_ in found]
        first, last = (plain.count(b" ", 0, f(starts)) if starts else None for f in (min, max))
        return n_words, len(found), first, last, sorted(base), sorted(labels), inside / n_words if n_words else 0.0


def find_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """Licence phrases and template matches of every whole text.

    ``score`` is the share of the text's words inside recognised wording. A null
    text, or one without words, has no labels and score 0. Further columns are
    ignored, and repeated documents are judged each on its own.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [*[pa.int64()] * 4, *[pa.list_(pa.string())] * 2, pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates)
        for piece in pieces(batches, "text"):
            columns = zip(*map(scanner.scan, each_text(piece.column(1))))
            yield pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, columns, kinds)], ["doc_id", *names])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double")


def licenses_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The licence labels of every document."""
    found = find_licenses(read_table(spark, folder, "documents"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})
