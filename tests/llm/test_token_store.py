from __future__ import annotations

import zlib

import numpy as np
import pytest

from airtime.llm import queries
from airtime.llm.corpus import read_table
from airtime.llm.perfect_hash import PerfectHash
from airtime.llm.token_store import TokenStore, write_token_store
from airtime.llm.tokenizing import tokenizer_path
from airtime.sources.task_files import whole_file
from tests.llm.texts import (
    BYTE_BPE,
    EDGE_CASE_TEXT_BY_ID,
    documents,
    library_ids,
    make_edge_case_documents,
    make_prose,
)


def token_stream_by_brute_force(texts: dict[int, str], end_id: int) -> list[tuple]:
    rows, offset = [], 0
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array([*library_ids(BYTE_BPE, text), end_id], "<u4")
        rows.append((doc_id, offset, len(token_ids), token_ids.tobytes()))
        offset += len(token_ids)
    return rows


@pytest.mark.parametrize("count", [0, 1, 2, 63, 20_000])
def test_hash_is_minimal_and_perfect_after_serialization_round_trip(count):
    keys = np.arange(count) * 7919 - 1000
    serialized = PerfectHash.build(keys).to_bytes()
    assert serialized == PerfectHash.build(keys[::-1]).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized + b"more").slots(keys)) == list(
        range(count)
    )
    assert 8 * len(serialized) <= 3.5 * count + 1024


def test_duplicate_keys_are_rejected():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([4, 4]))


def test_shards_store_raw_token_ids_in_order_and_support_key_lookup(spark, tmp_path):
    texts = {i * 37 % 1009 * 3: make_prose(5 + i % 40, i) for i in range(300)}
    documents(spark, texts).write.parquet(source_path := str(tmp_path / "docs"))
    store_dir = tmp_path / "a store"
    options = {"end_id": 2, "shard_input_bytes": 4000, "partition_keys": 50}
    write_token_store(
        spark.read.parquet(source_path),
        str(store_dir),
        tokenizer_path(BYTE_BPE),
        **options,
    )

    shards = sorted(store_dir.glob("shard-*.bin"))
    expected = token_stream_by_brute_force(texts, 2)
    assert len(shards) > 3 and len(list(store_dir.glob("index-*.mph"))) == 6
    payload = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert payload.astype("<u4").tobytes() == b"".join(row[3] for row in expected)

    store = TokenStore.open(str(store_dir))
    for doc_id, text in texts.items():
        assert store.get(doc_id).tolist() == [*library_ids(BYTE_BPE, text), 2]
        assert store.get(doc_id + 1) is None
    sample_ids = [row[0] for row in expected[::7]]
    keys_df = spark.createDataFrame(
        [[key] for key in (*sample_ids, *sample_ids, None, 1, -5)], "doc_id long"
    )
    assert sorted(map(tuple, store.read(keys_df).collect())) == expected[::7]


def test_handles_edge_case_rows_and_end_id_exceeding_uint16(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    store = write_token_store(
        docs_df, str(tmp_path), tokenizer_path(BYTE_BPE), end_id=70_000
    )
    assert sorted(
        map(tuple, store.read(docs_df).collect())
    ) == token_stream_by_brute_force(EDGE_CASE_TEXT_BY_ID, 70_000)


def test_empty_store_is_valid_and_overwrite_is_rejected(spark, tmp_path):
    args = documents(spark, {}), str(tmp_path), tokenizer_path(BYTE_BPE), 2
    store = write_token_store(*args)
    assert (
        store.get(1) is None and store.read(documents(spark, {1: "a"})).collect() == []
    )
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_interrupted_write_leaves_no_shard_or_store(tmp_path):
    with pytest.raises(KeyboardInterrupt), whole_file(
        f"{tmp_path}/shard-000000.bin"
    ) as stream:
        stream.write(b"half")
        raise KeyboardInterrupt
    assert not list(tmp_path.glob("shard-*"))
    with pytest.raises(FileNotFoundError):
        TokenStore.open(str(tmp_path))


def test_query_round_trips_sample_corpus(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in token_stream_by_brute_force(texts, 2)
    ]
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, folder).collect())) == expected
    )
