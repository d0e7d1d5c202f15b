import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm import pair_index, token_alignment
from ledgerloom.llm.token_alignment import Aligner
from ledgerloom.llm.token_ids import byte_level_alphabet

TEXTS = [
    "Harbours freeze in winter, and in winter harbours sleep.\nThe ice is thick.",
    " two  blanks\n\nand\r\nreturns\t tab ", "naïve élève — 语言 🙂 ½ don't we'll", "", None, " ", "\n", "\n a", "x",
    "a ▁ mark that reads back as a blank", "<|endoftext|> </s> <0x0A> plain text", "nbsp  here \x85 x \x1c y",
    "Z" * 3000, "\x00 zero", "harbours in winter", "é combined 　 wide",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def whole_text(paths, text):
    """Both encodings of the whole text, groups and links by comparing all spans."""
    a_model, b_model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    alphabet = byte_level_alphabet()
    if not text:
        return "", 0, 0, 0, []
    want = f" {text}".encode()
    spans, ids = [], [a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text)]
    for side, found in enumerate(ids):
        at, out = 0, []
        for i in found:
            if side == 0:
                piece = bytes(alphabet[c] for c in a_model.id_to_token(i))
            elif b_model.is_byte(i):
                piece = bytes([int(b_model.id_to_piece(i)[3:5], 16)])
            else:
                piece = b_model.id_to_piece(i).replace("▁", " ").encode()
            out.append((i, at, at + len(piece), piece))
            at += len(piece)
        if b"".join(x[3] for x in out) != want:
            return "", 0, 0, 0, []
        spans.append(out)
    ends = sorted({x[2] for x in spans[0]} & {x[2] for x in spans[1]})
    groups = ";".join(
        "|".join(",".join(str(i) for i, _, stop, _ in side if low < stop <= high) for side in spans)
        for low, high in zip([0, *ends], ends, strict=False)
    )
    links = [(i, j) for i, s, t, _ in spans[0] for j, u, v, _ in spans[1] if s < v and u < t]
    return groups, len(spans[0]), len(spans[1]), len(ends), links


def test_chunks_align_as_whole_texts_do(paths):
    align = Aligner(*paths)
    for texts in (TEXTS, TEXTS[::-1], TEXTS[:3]):
        found = align(texts)
        for i, text in enumerate(texts):
            groups, n_a, n_b, n_groups, links = whole_text(paths, text)
            assert (found.groups[i], found.n_a[i], found.n_b[i], found.n_groups[i]) == (groups, n_a, n_b, n_groups), text
            pairs = found.link_pair[found.link_text == i]
            assert Counter(zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), strict=True)) == Counter(links)


def test_bitmaps_keep_counts():
    rng = np.random.default_rng(2)
    for n, top in ((1, 65536), (40, 65536), (5000, 6000), (65536, 65536)):
        places = np.sort(rng.choice(top, n, replace=False))
        counts = rng.integers(1, 70, n)
        planes = pair_index.pack_counts(places, counts)
        total = np.zeros(65536, dtype=int)
        np.add.at(total, *pair_index.unpack_counts(planes))
        assert total[places].tolist() == counts.tolist() and total.sum() == counts.sum()
        assert pair_index.documents_in(planes) == n


@pytest.mark.parametrize("postings", [2_000_000, 10])
def test_scores_equal_brute_force(spark, tmp_path, monkeypatch, paths, postings):
    texts = [*TEXTS, *TEXTS[:3], *(f"winter {i % 7} harbours, {'ice ' * (i % 5)}" for i in range(60))]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_a long")
    table.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(pair_index, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(pair_index, "BROADCAST_PAIRS", postings)
    rows = {r.doc_id: r for r in pair_index.run_token_alignment(spark, str(tmp_path)).collect()}
    found = [whole_text(paths, t) for t in texts]
    documents = Counter(pair for *_, links in found for pair in set(links))
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    assert len(rows) == len(texts)
    for i, (groups, n_a, n_b, n_groups, links) in enumerate(found):
        digest = hashlib.sha256(groups.encode()).hexdigest() if n_a else ""
        best = sum(documents[p] == most[p[0]] for p in links)
        assert tuple(rows[i]) == (i, n_a, n_b, n_groups, len(links), best, sum(documents[p] for p in links), digest)


def test_chunks_are_forgotten_when_there_are_many(paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "CACHED_CHUNKS", 2)
    align = Aligner(*paths)
    assert align(TEXTS).groups == align(TEXTS[:5]).groups + align(TEXTS[5:]).groups


def test_no_documents_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert pair_index.run_token_alignment(spark, str(tmp_path)).count() == 0
