"""License texts and notices, matched against templates with markup.

A template is the wording that must be there, in order. ``[[...]]`` marks words
that may be missing, and ``<<n>>`` stands for up to n words of any kind, such as
a name or a year. ``a|b`` is either word, and ``a-b`` may also be written as one.
Each template becomes an automaton over words. It accepts a stretch of text only
if all mandatory wording matches exactly.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.wordhash import PUNCTUATION, hash_word, window_hashes, within_text, words_of
from shopflow.sources.tables import table_path

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The licenses of the BSD family share their first two conditions and the disclaimer.
BSD_CONDITIONS = """
        redistribution and use in source and binary forms with or without modification are permitted provided
        that the following conditions are met [[1]] [[a]] redistributions of source code must retain the above
        copyright notice [[unmodified]] this list of conditions and the following disclaimer [[2]] [[b]]
        redistributions in binary form must reproduce the above copyright notice this list of conditions and
        the following disclaimer in the documentation and or other materials provided with the distribution"""
BSD_ADVERTISING = """
        [[3]] [[c]] all advertising materials mentioning features or use of this software must display the
        following acknowledgement|acknowledgment this product includes software developed by <<30>>"""
BSD_NAMES = """
        [[3]] [[4]] [[c]] [[d]] neither the name|names of <<20>> nor the names of [[its]] [[their]] [[other]]
        contributors may be used to endorse or promote products derived from this software without specific
        prior written permission"""
BSD_AUTHOR = """
        [[3]] [[4]] [[c]] [[d]] the name|names of <<20>> may not be used to endorse or promote products derived
        from this software without specific prior written permission"""
BSD_DISCLAIMER = """
        this software is provided by <<20>> as is and any express|expressed or implied warranties including but
        not limited to the implied warranties of merchantability and fitness for a particular purpose are
        disclaimed in no event shall <<20>> be liable for any direct indirect incidental special exemplary or
        consequential damages including but not limited to procurement of substitute goods or services loss of
        use data or profits or business interruption however caused and on any theory of liability whether in
        contract strict liability or tort including negligence or otherwise arising in any way out of the use
        of this software even if advised of the possibility of such damage|damages"""

TEMPLATES = {
    "mit-text": """
        permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including
        without limitation the rights to use copy modify merge publish distribute sub-license and or sell
        copies of the software and to permit persons to whom the software is furnished to do so subject to
        the following conditions the above copyright notice and this permission notice [[including the next
        paragraph]] shall be included in all copies or substantial portions of the software the software is
        provided as is without warranty of any kind express or implied including but not limited to the
        warranties of merchantability fitness for a particular purpose and non-infringement in no event shall
        <<20>> be liable for any claim damages or other liability whether in an action of contract tort or
        otherwise arising from out of or in connection with the software or the use or other dealings in the
        software""",
    "isc-text": """
        permission to use copy modify and [[or]] distribute this software for any purpose with or without fee
        is hereby granted provided that the above copyright notice and this permission notice appear in all
        copies the software is provided as is and <<20>> disclaims|disclaim all warranties with regard to this
        software including all implied warranties of merchantability and fitness in no event shall <<20>> be
        liable for any special direct indirect or consequential damages or any damages whatsoever resulting
        from loss of use data or profits whether in an action of contract negligence or other tortious action
        arising out of or in connection with the use or performance of this software""",
    "bsd-2-text": BSD_CONDITIONS + BSD_DISCLAIMER,
    "bsd-3-text": BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER,
    "bsd-3-author-text": BSD_CONDITIONS + BSD_AUTHOR + BSD_DISCLAIMER,
    "bsd-4-text": BSD_CONDITIONS + BSD_ADVERTISING + BSD_NAMES + BSD_DISCLAIMER,
    "bsd-4-author-text": BSD_CONDITIONS + BSD_ADVERTISING + BSD_AUTHOR + BSD_DISCLAIMER,
    "apache-2.0": "licensed under the apache license [[version]] 2 0 [[the license]]",
    "gpl-2.0": "licensed under the [[gnu]] general public license [[version]] 2",
    "gpl-3.0": "licensed under the [[gnu]] general public license [[version]] 3",
    "gpl-notice": """
        you can redistribute it and or modify it under the terms of the gnu general public license as published
        by the free software foundation either version <<1>> of the license or [[at your option]] any later
        version""",
    "mit": "released under the [[terms of the]] mit license",
    "cc-by-nc": "licensed under [[a]] [[creative commons]] cc by nc [[4 0]]",
    "cc-by": "licensed under [[a]] [[creative commons]] cc by 4 0",
}
ANY = 0                  # transition on any word


class Automaton:
    """Steps on words: ``steps[state]`` lists (word hash or ANY, next state)."""

    def __init__(self, template: str):
        self.steps: list[list[tuple[int, int]]] = [[]]
        skips: dict[int, list[int]] = {}
        at, opened = 0, 0
        for part in re.findall(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+", template):
            if part == "[[":
                opened = at
            elif part == "]]":
                skips.setdefault(opened, []).append(at)
            else:
                wild, start = part.startswith("<<"), at
                for word in [None] * int(part[2:-2]) if wild else part.split("-"):
                    if wild:
                        skips.setdefault(at, []).append(at + 1)
                    self.steps[at] += [(ANY if wild else hash_word(w), at + 1) for w in (word or "").split("|")]
                    self.steps.append([])
                    at += 1
                if "-" in part:
                    self.steps[start].append((hash_word(part.replace("-", "")), at))
        self.end = at
        self.reach = [self._closure(s, skips) for s in range(at + 1)]
        # Templates start with mandatory words: their first pair finds the places to try.
        self.start = np.array([self.steps[0][0][0], self.steps[1][0][0]], dtype=np.uint64)

    @staticmethod
    def _closure(state: int, skips: dict[int, list[int]]) -> set[int]:
        found, todo = set(), [state]
        while todo:
            state = todo.pop()
            if state not in found:
                found.add(state)
                todo += skips.get(state, [])
        return found

    def accepts(self, words: np.ndarray) -> bool:
        """Whether some beginning of the words is a text of the template."""
        states = self.reach[0]
        for word in words:
            if self.end in states:
                return True
            word = int(word)
            states = {r for s in states for want, to in self.steps[s] if want in (ANY, word) for r in self.reach[to]}
            if not states:
                return False
        return self.end in states


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, str] | None = None) -> DataFrame:
    """Find license phrases and whole license wordings in every text.

    Returns id, n_words, phrase_starts (word positions of all phrases),
    phrase_labels, template_labels (names of the templates found) and score: 1
    if a template matches, 0.5 if only a phrase stands there, else 0.

    Null and empty texts have no words and no labels; null ids, repeated rows
    and empty tables are passed through.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wordings = TEMPLATES if templates is None else templates

    def scan(batch, phrases, automata):
        for words in words_of(batch["text"], PUNCTUATION, lower=True):
            first, n = words.first_word(), words.n_rows
            starts, labels, matched = ([[] for _ in range(n)] for _ in range(3))
            for label, length, wanted in phrases:
                hits = np.flatnonzero(within_text(words.row, length))
                for at in hits[window_hashes(words.hash, length)[hits] == wanted].tolist():
                    i = words.row[at] - words.first_row
                    starts[i].append(at - first[i])
                    labels[i].append(label)
            for name, automaton in automata.items():
                pair = (words.hash[:-1] == automaton.start[0]) & (words.hash[1:] == automaton.start[1])
                for at in np.flatnonzero(pair).tolist():
                    i = words.row[at] - words.first_row
                    if name not in matched[i] and automaton.accepts(words.hash[at:first[i + 1]][:automaton.end]):
                        matched[i].append(name)
            yield pa.RecordBatch.from_arrays(
                [batch["id"][words.first_row:words.first_row + n], pa.array(np.diff(first)),
                 pa.array(starts, pa.list_(pa.int64())), pa.array([sorted(set(x)) for x in labels], pa.list_(pa.string())),
                 pa.array([sorted(x) for x in matched], pa.list_(pa.string())),
                 pa.array([1.0 if m else 0.5 if p else 0.0 for m, p in zip(matched, labels)])],
                names=["id", "n_words", "phrase_starts", "phrase_labels", "template_labels", "score"])

    def run(batches):
        phrases = []
        for phrase, label in PHRASES.items():
            hashes = np.array([hash_word(w) for w in phrase.split()], dtype=np.uint64)
            phrases.append((label, len(hashes), window_hashes(hashes, len(hashes))[0]))
        automata = {name: Automaton(template) for name, template in wordings.items()}
        for batch in batches:
            yield from scan(batch, phrases, automata)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, phrase_starts array<long>, phrase_labels array<string>, "
                                "template_labels array<string>, score double").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and wordings of every document."""
    found = find_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select(
        "doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"), F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", "template_labels")), ",").alias("labels"), "score")
