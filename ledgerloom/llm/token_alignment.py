"""Token ids of one text under two tokenizers, aligned by the bytes that they cover."""

from __future__ import annotations

import os
import re
from functools import cache
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm.token_ids import byte_level_alphabet

# A single blank or line feed between other characters: no token of either tokenizer reaches across its start.
CHUNK_START = re.compile(r"(?<=\S)(?=[ \n]\S)")
CACHED_CHUNKS = 250_000


class Alignment(NamedTuple):
    """Two tokenizations of the same bytes. Links are pairs of tokens that share bytes."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    link_a: np.ndarray  # positions in a and b, in order of a
    link_b: np.ndarray
    group_ends: np.ndarray  # byte offsets where tokens of both end


def align(a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    first = np.searchsorted(b_ends, a_ends - a_sizes, side="right")
    last = np.searchsorted(b_ends, a_ends, side="left")
    counts = last - first + 1
    link_a = np.repeat(np.arange(len(a)), counts)
    link_b = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)
    return Alignment(a, b, a_ends, b_ends, link_a, link_b, np.intersect1d(a_ends, b_ends, assume_unique=True))


def group_texts(found: Alignment) -> np.ndarray:
    """Every id in group order, first A's and then B's, with the mark that follows it: ``a1,a2|b1;``."""
    group_a = np.searchsorted(found.group_ends, found.a_ends)
    group_b = np.searchsorted(found.group_ends, found.b_ends)
    ids = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    marks = np.zeros(len(ids), dtype=np.int64)
    place_a = np.arange(len(found.a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(found.b)) + np.searchsorted(group_a, group_b, side="right")
    ids[place_a], ids[place_b] = found.a, found.b
    marks[place_a[np.searchsorted(found.a_ends, found.group_ends)]] = 1
    marks[place_b[np.searchsorted(found.b_ends, found.group_ends)]] = 2
    return _id_texts(int(ids.max(initial=0)) + 1)[marks, ids]


@cache
def _id_texts(n: int) -> np.ndarray:
    return np.array([[f"{i}{mark}" for i in range(n)] for mark in ",|;"], dtype=object)


class Aligned(NamedTuple):
    """A run of texts: per text its numbers of tokens, groups and links, and its groups in writing."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    link_text: np.ndarray  # for every link, its text's position in the run
    link_pair: np.ndarray  # and its two ids, the first in the upper 32 bits


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentencepiece one (B) over a blank and the text.

    Both treat what lies between two chunk starts alike wherever it stands, so each distinct chunk is encoded and
    aligned once, many of them in one call, and remembered until there are ``CACHED_CHUNKS``. A text with a chunk
    whose tokens don't spell it has no tokens, nor has an empty text.
    """

    def __init__(self, byte_level_path: str, sentencepiece_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._a = Tokenizer.from_file(byte_level_path)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=sentencepiece_path)
        alphabet = byte_level_alphabet()
        entries = {i: entry for entry, i in self._a.get_vocab().items()}
        self._a_bytes = [bytes(alphabet[c] for c in entries.get(i, "")) for i in range(max(entries) + 1)]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_bytes = [
            bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self._a_sizes, self._b_sizes = (np.array([len(x) for x in t]) for t in (self._a_bytes, self._b_bytes))
        self._whole = any("▁" in p.lstrip("▁") or "\n" in p for p in pieces)
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._groups: list[str] = []
        self._sizes = np.zeros((0, 5), dtype=np.int64)  # a, b, groups, links, 1 if misspelt
        self._pairs = np.zeros(0, dtype=np.int64)

    def _spelt(self, chunks: list[str]) -> Alignment | None:
        """The alignment of the chunks end to end, or None if the tokens of either don't spell them."""
        text = "".join(chunks)
        lead = text[0] == " "
        a = self._a.encode(text, add_special_tokens=False).ids
        b = self._b.encode(text[lead:])[not lead:]  # B adds a blank, here a token of its own before a line feed
        want = text.encode()
        if b"".join(map(self._a_bytes.__getitem__, a)) != want or b"".join(map(self._b_bytes.__getitem__, b)) != want:
            return None
        a, b = np.array(a), np.array(b)
        return align(a, self._a_sizes[a], b, self._b_sizes[b])

    def _learn(self, chunks: list[str]) -> None:
        found = self._spelt(chunks)
        if found is None and len(chunks) > 1:
            self._learn(chunks[: len(chunks) // 2])
            self._learn(chunks[len(chunks) // 2 :])
            return
        self._number.update(zip(chunks, range(len(self._number), len(self._number) + len(chunks)), strict=True))
        if found is None:
            self._groups.append("")
            self._sizes = np.append(self._sizes, [[0, 0, 0, 0, 1]], axis=0)
            return
        ends = np.cumsum([len(c.encode()) for c in chunks])
        a = np.searchsorted(found.a_ends, ends, side="right")
        b = np.searchsorted(found.b_ends, ends, side="right")
        groups = np.searchsorted(found.group_ends, ends, side="right")
        links = np.searchsorted(found.link_a, a)
        sizes = np.diff(np.stack([a, b, groups, links, np.zeros_like(a)], axis=1), axis=0, prepend=0)
        self._sizes = np.concatenate([self._sizes, sizes])
        self._pairs = np.concatenate([self._pairs, found.a[found.link_a].astype(np.int64) << 32 | found.b[found.link_b]])
        texts, stops = group_texts(found).tolist(), (a + b).tolist()
        self._groups += ["".join(texts[i:j]) for i, j in zip([0, *stops], stops, strict=False)]

    def __call__(self, texts: list[str | None]) -> Aligned:
        parts = [([f" {t}"] if self._whole else CHUNK_START.split(f" {t}")) if t else [] for t in texts]
        if len(self._number) > CACHED_CHUNKS:
            self._forget()
        new = {c for part in parts for c in part}.difference(self._number)
        open_ended = [c for c in new if c[-1].isspace()]  # the end of a text: its blanks would run into the next chunk
        for chunk in open_ended:
            self._learn([chunk])
        if closed := list(new.difference(open_ended)):
            self._learn(closed)
        numbers = [[self._number[c] for c in part] for part in parts]
        at = np.array([n for part in numbers for n in part], dtype=np.int64)
        text = np.repeat(np.arange(len(texts)), [len(part) for part in numbers])
        totals = np.zeros((len(texts), 5), dtype=np.int64)
        np.add.at(totals, text, self._sizes[at])
        good = totals[:, 4] == 0
        totals[~good] = 0
        at, text = at[good[text]], text[good[text]]
        counts = self._sizes[at, 3]
        starts = (np.cumsum(self._sizes[:, 3]) - self._sizes[:, 3])[at]
        links = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        groups = ["".join([self._groups[n] for n in part])[:-1] if ok else "" for part, ok in zip(numbers, good, strict=True)]
        return Aligned(*totals[:, :4].T, groups, np.repeat(text, counts), self._pairs[links])


@cache
def aligner(byte_level_path: str, sentencepiece_path: str) -> Aligner:
    """One aligner per worker process, so that tasks share the remembered chunks."""
    return Aligner(byte_level_path, sentencepiece_path)
