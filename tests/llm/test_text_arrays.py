import re

import numpy as np
import pyarrow as pa

from ledgerloom.llm import text_arrays as ta

TEXTS = ["The cat\tsat ", None, "", "the CAT", "é ü\x0bñandú\n\n", "cat", "\nx", " "]


def hashed(texts):
    return ta.utf8(pa.array(texts, pa.string()))


def test_equal_words_hash_alike_anywhere():
    hashes, offsets = ta.word_hashes(*hashed(TEXTS))
    words = [w.lower() for t in TEXTS for w in re.findall(r"[^ \t-\r]+", t or "")]
    assert np.diff(offsets).tolist() == [len(re.findall(r"[^ \t-\r]+", t or "")) for t in TEXTS]
    assert len(set(hashes.tolist())) == len(set(words)) == len(set(zip(words, hashes.tolist(), strict=True)))
    again, _ = ta.word_hashes(*hashed(["zz cat"]))
    assert again[1] == hashes[words.index("cat")]


def test_lines_as_split_gives_them():
    data, offsets = hashed(TEXTS)
    rows, starts, stops = ta.line_spans(data, offsets)
    got = [(int(r), bytes(data[a:b]).decode()) for r, a, b in zip(rows, starts, stops, strict=True)]
    assert got == [(i, line) for i, t in enumerate(TEXTS) for line in (t or "").split("\n")]


def test_character_shingles_count_characters():
    data, offsets = hashed(["ñandú ñandú", "ab", ""])
    shingles, at = ta.character_shingles(data, offsets[:-1], offsets[1:], 5)
    assert np.diff(at).tolist() == [7, 1, 0]
    assert shingles[0] == shingles[6] and len(set(shingles[:7].tolist())) == 6


def test_slices_cover_every_row(monkeypatch):
    monkeypatch.setattr(ta, "SLICE_BYTES", 10)
    batch = pa.RecordBatch.from_arrays([pa.array(["x" * n for n in (3, 9, 40, 0, 2)])], names=["text"])
    assert [len(x) for x in ta.text_slices(batch)] == [1, 1, 1, 2]
