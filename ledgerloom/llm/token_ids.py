"""Token ids of whole texts by a public tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
from tokenizers import Tokenizer

END_ID = 2
CACHED_WORDS = 400_000

# Latin letters that lower-casing and composing leave one letter each, then up to three marks.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įĲ-ſ]*)([!-&(-/:-@\[-`{-~]{0,3})")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow in order from character 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, an end id after each text.

    Some tokenizers drop white space and never look across it. A text's ids are then those of
    its words in order, and most words have been seen before: their ids are remembered, up to
    ``CACHED_WORDS`` words. Other tokenizers get each text whole.
    """

    def __init__(self, path: str, end_id: int = END_ID) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._tokenizer = Tokenizer.from_file(path)
        self._end = np.array([end_id], dtype="<u4").tobytes()
        self._known: dict[str, bytes] = {}
        self._by_word = self._encode(["a b"]) == [b"".join(self._encode(["a", "b"]))]
        # A word of plain letters may need only the tokenizer's model, which is several times faster.
        self._bytes = {b: c for c, b in byte_level_alphabet().items()}
        self._marks = {"": b""}
        samples = ["Harbour", "the", "Winterly,", "x.", "Élèves%%%", "straße", "(*)"]
        self._plain = self._by_word and [self._letters(x) for x in samples] == self._encode(samples)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _letters(self, word: str) -> bytes | None:
        """Ids of a word of Latin letters, also with a few marks after them; None for any other."""
        found = PLAIN_WORD.fullmatch(word)
        if not found:
            return None
        letters, marks = found.groups()
        if marks not in self._marks:
            self._marks[marks] = self._encode([marks])[0]
        if not letters:
            return self._marks[marks]
        letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self._bytes)
        ids = [x.id for x in self._tokenizer.model.tokenize(letters)]
        return array("I", ids).tobytes() + self._marks[marks]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        plain = {w: ids for w in words if (ids := self._letters(w)) is not None} if self._plain else {}
        others = [w for w in words if w not in plain]
        return plain | dict(zip(others, self._encode(others), strict=True))

    def __call__(self, text: str | None) -> bytes:
        if not self._by_word:
            return self._encode([text or ""])[0] + self._end
        words = (text or "").replace("\n", " ").split(" ")
        known = self._known
        new = list(set(words).difference(known))
        if len(known) + len(new) > CACHED_WORDS:
            fresh = self._learn(new)
            return b"".join([known.get(w) or fresh.get(w, b"") for w in words]) + self._end
        if new:
            known.update(self._learn(new))
        return b"".join(map(known.__getitem__, words)) + self._end


@cache
def text_encoder(path: str, end_id: int = END_ID) -> TextEncoder:
    """One encoder per worker process, so that tasks share the remembered words."""
    return TextEncoder(path, end_id)
