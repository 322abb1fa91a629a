"""Find licence statements by templates with optional and replaceable regions.

A template is wording with markup: ``[[ ... ]]`` may be missing and ``{n}`` stands for up
to n words of any kind.  It compiles into an automaton over words; a text is marked where
some run of its words leads through the automaton, so all other wording must match
exactly.  Words are lower-cased runs of letters, digits and characters beyond ASCII.

Null and empty texts have no words and no marks.  ``doc_id`` may have any type.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelpulse.llm.wordarrays import ALPHANUMERIC, sequences, slices, small_batches, words_of

#: Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met [[{1}]] redistributions of source code must retain the above copyright notice this list "
    "of conditions and the following disclaimer [[{1}]] redistributions in binary form must reproduce the above copyright "
    "notice this list of conditions and the following disclaimer in the documentation and or other materials provided with "
    "the distribution "
)
_BSD_DISCLAIMER = (
    "this software is provided by {12} as|\u201cas is|is\u201d and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be "
    "liable for any direct indirect incidental special exemplary or consequential damages including but not limited to "
    "procurement of substitute goods or services loss of use data or profits or business interruption however caused and on "
    "any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any "
    "way out of the use of this software even if advised of the possibility of such damage"
)

#: Public licences and standard notices of licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "licensed under the apache license version 2 0 [[the license]]",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": (
        _BSD_CONDITIONS + "[[{1}]] neither the name of {12} nor the names of its|his|her|their contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission " + _BSD_DISCLAIMER
    ),
    "CC-BY": "[[this {3} is]] licensed under [[a|the]] [[creative commons]] [[attribution]] cc by [[{1} {1}]] [[license]]",
    "CC-BY-4.0": "licensed under [[a|the]] creative commons attribution 4 0 international [[license]]",
    "GPL": "[[this {3} is]] licensed under the [[terms of the]] gnu general public license [[version {1}]]",
    "GPL-3.0-or-later": (
        "{4} is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
        "published by the free software foundation either version 3 of the license or at your option any later version"
    ),
    "ISC": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies the software is provided "
        "as|\u201cas is|is\u201d and {8} disclaims all warranties with regard to this software including all implied warranties of "
        "merchantability and fitness in no event shall {8} be liable for any special direct indirect or consequential damages or "
        "any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other "
        "tortious action arising out of or in connection with the use or performance of this software"
    ),
    "MIT": "[[released|licensed|distributed]] under the [[terms of the]] mit license",
    "MIT-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software|\u201csoftware\u201d to deal in the software without restriction including without limitation the rights "
        "to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to "
        "whom the software is furnished to do so subject to the following conditions the above copyright notice and this "
        "permission notice [[including the next paragraph]] shall be included in all copies or substantial portions of the "
        "software the software is provided as|\u201cas is|is\u201d without warranty of any kind express or implied including but not limited "
        "to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {8} be "
        "liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of "
        "or in connection with the software or the use or other dealings in the software"
    ),
}


class Automaton:
    """States of a template: moves[s] has (word or None for any, next state), skips[s] the states reached without a word."""

    def __init__(self, template: str):
        self.moves: list[list[tuple[str | None, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        begun: list[int] = []
        runs: list[list[str]] = [[]]
        state = 0
        for part in re.findall(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+", template):
            if part == "[[":
                begun.append(state)
                runs.append([])
            elif part == "]]":
                self.skips[begun.pop()].append(state)
                runs.append([])
            elif part[0] == "{":
                first = state
                for _ in range(int(part[1:-1])):
                    state = self._step(state, None)
                for s in range(first, state):
                    self.skips[s].append(state)
                runs.append([])
            else:
                word, *others = part.split("|")
                after = self._step(state, word)
                self.moves[state] += [(other, after) for other in others]
                state = after
                if not begun and "|" not in part:
                    runs[-1].append(part)
                else:
                    runs.append([])
        self.end = state
        #: The longest run of words that no match can lack; texts without it are passed over.
        self.anchor = max(runs, key=len)

    def _step(self, state: int, word: str | None) -> int:
        self.moves.append([])
        self.skips.append([])
        self.moves[state].append((word, len(self.moves) - 1))
        return len(self.moves) - 1

    def _closed(self, states: Iterable[int]) -> set[int]:
        found, left = set(), list(states)
        while left:
            if (s := left.pop()) not in found:
                found.add(s)
                left += self.skips[s]
        return found

    def accepts(self, words: list[str]) -> bool:
        """Whether some run of the words matches; all starts are followed at once."""
        start, states = self._closed([0]), set()
        for word in words:
            states = self._closed(n for s in states | start for w, n in self.moves[s] if w is None or w == word)
            if self.end in states:
                return True
        return self.end in start


@cache
def _automata() -> dict[str, Automaton]:
    return {label: Automaton(t) for label, t in TEMPLATES.items()}


@cache
def _phrase_hashes() -> dict[int, list[tuple[np.uint64, str]]]:
    """By number of words: hash and label of phrases; those of anchors have the label of their template."""
    out: dict[int, list[tuple[np.uint64, str]]] = {}
    for text, label in [*PHRASES.items(), *((" ".join(a.anchor), f"?{k}") for k, a in _automata().items())]:
        hashes = words_of(pa.array([text]), ALPHANUMERIC, lower=True).hashes
        out.setdefault(len(hashes), []).append((sequences(hashes, len(hashes))[0], label))
    return out


def license_marks(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, places of phrases and the labels found.

    n_base counts the places where a phrase of PHRASES stands, first_word and last_word are
    the least and greatest of their starts (null without any), base_labels their labels.
    labels adds those of matching templates.  score is 1 if a template matches, 0.5 if only
    a phrase stands there, else 0.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column("text"), ALPHANUMERIC, lower=True)
            left, rows = words.left(), batch.num_rows
            n_base, first, last = np.zeros(rows, np.int64), [None] * rows, [None] * rows
            base: list[set[str]] = [set() for _ in range(rows)]
            more: list[set[str]] = [set() for _ in range(rows)]
            for size, phrases in _phrase_hashes().items():
                runs = sequences(words.hashes, size)
                for value, label in phrases:
                    places = np.flatnonzero(runs == value)
                    places = places[left[places] >= size]
                    for doc, at in zip((np.searchsorted(words.first, places, "right") - 1).tolist(), places.tolist()):
                        if label[0] == "?":
                            more[doc].add(label[1:])
                            continue
                        at -= int(words.first[doc])
                        n_base[doc] += 1
                        base[doc].add(label)
                        first[doc] = at if first[doc] is None else min(first[doc], at)
                        last[doc] = at if last[doc] is None else max(last[doc], at)
            for doc in (i for i, labels in enumerate(more) if labels):
                a, b = words.first[doc], words.first[doc + 1]
                own = [words.data[s:e].tobytes().decode() for s, e in zip(words.starts[a:b], words.ends[a:b])]
                own = [w.translate(_LOWER) for w in own]
                more[doc] = {label for label in more[doc] if _automata()[label].accepts(own)}
            score = [1.0 if m else 0.5 if b else 0.0 for m, b in zip(more, base)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(words.counts), pa.array(n_base), pa.array(first, pa.int64()), pa.array(last, pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base]), pa.array([",".join(sorted(b | m)) for b, m in zip(base, more)]), pa.array(score),
                ],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        marked,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
