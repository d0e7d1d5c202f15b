import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerloom.llm.packing import balance, capacities, pack_documents, piece_digests
from ledgerloom.llm.tables import frugal
from ledgerloom.llm.token_ids import TextEncoder, default_tokenizer


def test_capacities_hold_exactly_the_tokens():
    for n in (0, 1, 4095, 4096, 4097, 10_000):
        lengths = capacities(n, 4096)
        assert sum(lengths) == n
        assert all(x == 4096 or x & (x - 1) == 0 for x in lengths)


def test_balance_evens_out_attention_cost():
    lengths = [3000] * 4 + [100] * 120 + [284] * 15
    cost = defaultdict(float)
    for _, _, take, sequence in balance(lengths, 4096):
        cost[sequence] += take + take * take / 4096
    full = [c for s, c in cost.items() if s < sum(lengths) // 4096]
    assert max(full) < 1.7 * min(full)


def test_encoder_equals_encoding_whole_texts():
    whole = Tokenizer.from_file(default_tokenizer())
    odd = ["Harbours, HARBOURS. harbours., a. ,. don't. Straße, naïve.", "", "It's a  test,\nwith\ttabs and é ÀÉ 12345", " \x1c lead", "x" * 5000, "a <|endoftext|> b",
           "ÉLÈVES%%% Ŀ ŉ İstanbul ıſ ß. (*) --- ---- e\u0301t\u00e9, '' 's. it's. ÿ×÷ ĳĲ &&& a.b <|x|>"]
    encode = TextEncoder(default_tokenizer())
    for text in odd:
        assert np.frombuffer(encode(text), "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]


def test_every_token_lies_in_exactly_one_piece(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["lorem", "ipsum", "dolor", "xyz12"], n)) for n in rng.integers(0, 900, 60)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", "long " * 9000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    pieces = pack_documents(docs, default_tokenizer())
    got = [r.asDict() for r in pieces.collect()]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    whole = Tokenizer.from_file(default_tokenizer())
    for doc_id, text, _ in rows:
        want = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        parts = sorted(by_doc[doc_id], key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in parts) == want
        assert all(r["doc_tokens"] * 4 == len(want) for r in parts)
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at == 4096 or at & (at - 1) == 0
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in piece_digests(pieces).collect()}
    assert all(digests[r["doc_id"], r["start"]] == zlib.crc32(bytes(r["ids"])) for r in got)


def test_no_documents_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0


def test_a_finished_task_returns_freed_memory():
    def megabytes():
        return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) // 1024

    kept = []

    def step(batches):
        for batch in batches:
            blocks = [b"%2000d" % i for i in range(100_000)]
            kept.append(b"%2000d" % len(blocks))  # lies above the blocks, so the heap can't just end sooner
            yield batch

    batch = pa.RecordBatch.from_pydict({"doc_id": [1]})
    before = megabytes()
    assert list(frugal(step)(iter([batch]))) == [batch]
    assert megabytes() < before + 50
