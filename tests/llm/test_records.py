import io
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import records
from ledgerloom.llm.token_ids import default_tokenizer


def test_frames_round_trip_and_damage_is_found():
    framed = records.frame(b"abc") + records.frame(b"")
    source = io.BytesIO(framed)
    assert [records.read_frame(source) for _ in range(3)] == [b"abc", b"", None]
    for at in range(len(records.frame(b"abc"))):
        broken = bytearray(framed)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            records.read_frame(io.BytesIO(bytes(broken)))


def test_wide_ids_keep_four_bytes():
    ids = np.array([1, 70_000], "<u4").tobytes()
    for doc_id in (None, 0, -(2**63), 2**63 - 1):
        assert records.parse_payload(records.payload(doc_id, ids)) == (doc_id, ids)


def test_addresses_name_the_storage_that_spark_means(spark, scratch_dir):
    assert records.arrow_address(spark, scratch_dir) == f"file://{scratch_dir}"
    assert records.arrow_address(spark, f"file://{scratch_dir}/a") == f"file://{scratch_dir}/a"


def test_records_come_back_in_order(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(records, "BLOCK_BYTES", 2000)
    texts = {i: "word " * (i % 37) + str(i) for i in range(200)} | {7: None, 8: "", 9: "x y " * 20_000}
    rows = [(i, t, 1) for i, t in texts.items()]
    path = f"file://{scratch_dir}/out"
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(5)
    records.write_token_records(docs, path, default_tokenizer())
    got = records.record_digests(records.read_token_records(spark, path)).orderBy("doc_id").collect()
    whole, start = Tokenizer.from_file(default_tokenizer()), 0
    assert [r.doc_id for r in got] == sorted(texts)
    for r in got:
        ids = np.array([*whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not [x for x in os.listdir(f"{scratch_dir}/out/shards") if x.startswith("_")]


def test_empty_table_and_repeated_ids(spark, scratch_dir):
    for name, rows in (("none", []), ("twice", [(1, "a"), (1, "a"), (None, "b")])):
        path = f"file://{scratch_dir}/{name}"
        records.write_token_records(spark.createDataFrame(rows, "doc_id long, text string"), path, default_tokenizer())
        assert records.read_token_records(spark, path).count() == len(rows)
