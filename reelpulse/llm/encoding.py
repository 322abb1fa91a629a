"""Encode columns of text with a public tokenizer file, at corpus speed.

A tokenizer works on each stretch of text between blanks alone, so a worker encodes
every distinct stretch once and looks repeats up.  The ids are those that the
tokenizer gives for the whole text; tests compare them.
"""

from __future__ import annotations

import os
import re
from functools import cache
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from reelpulse.llm.wordarrays import byte_class, words_of

_BLANKS = byte_class(" \n")
_AFTER_SPACE = np.uint64(0x5851F42D4C957F2D)
#: Distinct stretches that a worker keeps; beyond it starts anew, which costs time only.
KEPT = 600_000
#: A word of letters, after a space or not, with marks behind it that never join with letters.
_PLAIN = re.compile(r"( ?)([^\W\d_]+)([.,!?;:\"()*#$%&|<>=+/-]*)").fullmatch


@cache
def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it can be seen, else one from 256 on."""
    seen = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) if b in seen else chr(256 + hidden.index(b)) for b in range(256)}


class Encoded(NamedTuple):
    """The ids of some texts, one after the other; text i has ids[first[i]:first[i + 1]]."""

    ids: np.ndarray
    first: np.ndarray


class TextEncoder:
    """Wraps a ``tokenizers`` file of one of two kinds.

    ``keeps_blanks``: a space belongs to the word after it and other blanks are ids of
    their own (byte-level); otherwise blanks only part words and leave no ids.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_blanks = len(self._encode([" "])[0]) > 0
        self.lowers = self._encode(["A"]) == self._encode(["a"])
        self.marks: dict[str, list[int]] = {"": []}
        added = "".join("|" + re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.unsettled = re.compile(rf"^ ?[^\S ]|\s$|^  {added}").search
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _stretches(self, texts: list[str]) -> list[list[int]]:
        """The ids of stretches.  Plain words go straight to the vocabulary's merges, which takes a third of the time."""
        out: list[list[int] | None] = []
        merge, letters = self.tokenizer.model.tokenize, _byte_letters()
        for text in texts:
            found = _PLAIN(text)
            if found is None or not (word := found[2]).isalpha() or not word.isascii() and ("\u03a3" in word or not is_normalized("NFC", word)):
                out.append(None)
                continue
            if self.lowers:
                word = word.lower()
                if not word.isalpha():  # a letter has become one with a mark, which parts words
                    out.append(None)
                    continue
            elif found[1]:
                word = " " + word
            if (marks := self.marks.get(found[3])) is None:
                marks = self.marks[found[3]] = self._encode([found[3]])[0]
            if found[1] or not word.isascii():
                word = word.encode().decode("latin-1").translate(letters)
            out.append([t.id for t in merge(word)] + marks)
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._encode([texts[i] for i in rest])):
            out[i] = ids
        return out

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.blanks: dict[bytes, int] = {}
        self.store, self.stored = np.zeros(1 << 16, np.uint32), 0
        self.begin, self.size, self.odd = (np.zeros(1 << 16, t) for t in (np.int64, np.int32, bool))
        self.entries = 0
        self._add([""])

    def _add(self, stretches: list[str]) -> int:
        """Encode and store stretches; the number of the first."""
        ids = self._stretches(stretches)
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))
        number, end = self.entries, self.entries + len(ids)
        while end > len(self.begin):
            self.begin, self.size, self.odd = (np.concatenate([x, np.zeros_like(x)]) for x in (self.begin, self.size, self.odd))
        while self.stored + len(flat) > len(self.store):
            self.store = np.concatenate([self.store, np.zeros_like(self.store)])
        self.store[self.stored : self.stored + len(flat)] = flat
        self.begin[number:end] = self.stored + np.cumsum(sizes) - sizes
        self.size[number:end] = sizes
        # Blanks of other kinds at an edge join those beside them, and so may added tokens.
        self.odd[number:end] = [bool(s.strip(" \n")) and self.unsettled(s) is not None for s in stretches]
        self.stored += len(flat)
        self.entries = end
        return number

    def _words(self, words, spaced: np.ndarray) -> np.ndarray:
        """The entry of each word."""
        keys = np.where(spaced, words.hashes ^ _AFTER_SPACE, words.hashes)
        distinct, place, entry = np.unique(keys, return_index=True, return_inverse=True)
        numbers = [self.known.get(k, -1) for k in distinct.tolist()]
        found = np.array(numbers, np.int64)
        new = np.flatnonzero(found < 0)
        if len(new):
            at = place[new]
            data = words.data.tobytes()
            texts = [
                (" " if s else "") + data[a:b].decode("utf-8", "replace")
                for a, b, s in zip(words.starts[at].tolist(), words.ends[at].tolist(), spaced[at].tolist())
            ]
            first = self._add(texts)
            found[new] = np.arange(first, first + len(new))
            self.known.update(zip(distinct[new].tolist(), found[new].tolist()))
        return found[entry]

    def _blank(self, run: bytes) -> int:
        if run not in self.blanks:
            self.blanks[run] = self._add([run.decode()])
        return self.blanks[run]

    def encode(self, texts: pa.Array) -> Encoded:
        """The ids of each text, without special tokens; null counts as empty."""
        if self.entries > KEPT:
            self._forget()
        words = words_of(texts, _BLANKS)
        n, counts = len(words.starts), words.counts
        # Entries in order: for each word what lies before it and the word; at a text's end what follows.
        opening = np.zeros(n, bool)
        opening[words.first[:-1][counts > 0]] = True
        before = np.empty(n, np.int64)
        before[1:] = words.ends[:-1]
        before[opening] = words.offsets[:-1][counts > 0]
        gap = words.starts - before
        spaced = (gap > 0) & (words.data[np.maximum(words.starts - 1, 0)] == ord(" ")) & self.keeps_blanks
        entries = np.zeros(2 * n + len(counts), np.int64)
        owner = np.repeat(np.arange(len(counts)), counts)
        places = 2 * np.arange(n) + owner
        entries[places + 1] = self._words(words, spaced)
        if self.keeps_blanks:
            data = words.data
            for i in np.flatnonzero(gap - spaced > 0).tolist():
                run = data[before[i] : words.starts[i] - spaced[i]].tobytes()
                if spaced[i] or len(run) == 1:
                    entries[places[i]] = self._blank(run)
                else:  # the last blank stands alone before a word
                    entries[places[i]] = self._pair(run)
            tails = np.where(counts > 0, words.ends[np.maximum(words.first[1:] - 1, 0)] if n else 0, words.offsets[:-1])
            for i in np.flatnonzero(words.offsets[1:] > tails).tolist():
                entries[2 * words.first[i + 1] + i] = self._blank(data[tails[i] : words.offsets[i + 1]].tobytes())
        sizes = self.size[entries].astype(np.int64)
        ends = np.cumsum(sizes)
        ids = self.store[np.repeat(self.begin[entries] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], 2 * words.first[1:] + np.arange(1, len(counts) + 1)])]
        odd = np.unique(owner[self.odd[entries[places + 1]]]) if self.keeps_blanks else []
        return self._whole(texts, ids, bounds, odd) if len(odd) else Encoded(ids, bounds)

    def _pair(self, run: bytes) -> int:
        """A run of blanks whose last one is encoded apart from the others."""
        key = b"|" + run
        if key not in self.blanks:
            a, b = self._encode([run[:-1].decode(), run[-1:].decode()])
            number = self._add([""])
            self.store = np.concatenate([self.store[: self.stored], np.array(a + b, np.uint32), self.store[self.stored :]])
            self.begin[number], self.size[number] = self.stored, len(a + b)
            self.stored += len(a + b)
            self.blanks[key] = number
        return self.blanks[key]

    def _whole(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray, odd: np.ndarray) -> Encoded:
        """Encode anew, each as a whole, the texts that stretches don't settle."""
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i, own in zip(odd.tolist(), self._encode([texts[i].as_py() or "" for i in odd.tolist()])):
            parts[i] = np.array(own, np.uint32)
        return Encoded(np.concatenate(parts), np.cumsum([0, *map(len, parts)]))


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder for each worker process and file."""
    return TextEncoder(path)


def with_end(encoded: Encoded, end: int) -> Encoded:
    """The same with one more id after each text."""
    counts = np.diff(encoded.first)
    first = encoded.first + np.arange(len(encoded.first))
    ids = np.full(first[-1], end, np.uint32)
    ids[np.arange(len(encoded.ids)) + np.repeat(np.arange(len(counts)), counts)] = encoded.ids
    return Encoded(ids, first)
