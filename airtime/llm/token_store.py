"""Token ids stored as raw binary shards, indexed by a minimal perfect hash of the document id.

A store is a directory containing:

- ``shard-N.bin``: raw little-endian token ids that can be memory-mapped. Documents are sorted by
  ascending id, both within and across shards.
- ``index-N.mph``: the perfect hash of the document ids in index partition ``N``, followed by one
  entry per slot: the key's fingerprint, its shard, and its offset and length in tokens.
- ``manifest.json``, written last: the id dtype, tokens per shard, and keys per partition.

Index partitions have a fixed expected size, so lookup cost is independent of the store's size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtime.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mix64,
    batch_slices,
    text_batch_slices,
)
from airtime.llm.corpus import deduplicate_by_id, range_index, range_starts
from airtime.llm.perfect_hash import PerfectHash
from airtime.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    broadcast_tokenizer,
    get_worker_encoder,
)
from airtime.scratch import materialize
from airtime.sources.folders import create_output_folder
from airtime.sources.sizes import MEGABYTE
from airtime.sources.task_files import open_file, whole_file

SHARD_INPUT_BYTES = 8 * MEGABYTE
KEYS_PER_PARTITION = 16_384

# The fingerprint is a bijective hash of the key, so lookups never return false positives.
_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<i4")]
)
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_IDS_PER_BATCH = 1 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_input_bytes: int = SHARD_INPUT_BYTES,
    partition_keys: int = KEYS_PER_PARTITION,
) -> TokenStore:
    """Tokenize each document, append ``end_id``, and write a store to a new or empty directory.

    Null or empty text is stored as just ``end_id``, and long text is not truncated. Rows with a
    null id are dropped, and duplicate ids keep the maximum text value. Empty input produces a
    valid, empty store. Other columns are ignored.
    """
    folder = create_output_folder(docs.sparkSession, path)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    deduplicated_df = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), "text")
    )
    shard_start_ids = range_starts(deduplicated_df, shard_input_bytes)
    sharded_df = deduplicated_df.withColumn(
        "shard", range_index(F.col("doc_id"), shard_start_ids)
    )
    sharded_df = sharded_df.repartitionById(
        len(shard_start_ids) or 1, F.col("shard").cast("int")
    )
    locations_df = materialize(
        _write_shards(sharded_df, folder.path, tokenizer_path, end_id, id_type),
        "places",
    )
    shard_stats = sorted(
        locations_df.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).collect()
    )
    n_partitions = max(
        1, math.ceil(sum(n_keys for _, _, n_keys in shard_stats) / partition_keys)
    )
    key_counts = dict(_write_index(locations_df, folder.path, n_partitions).collect())
    manifest = {
        "id_type": id_type,
        "shard_tokens": [n_tokens for _, n_tokens, _ in shard_stats],
        "partition_keys": [
            key_counts.get(partition_id, 0) for partition_id in range(n_partitions)
        ],
    }
    folder.create_text("./manifest.json", json.dumps(manifest))
    return TokenStore.open(folder.path)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed store. Use ``get`` in a training process and ``read`` in Spark."""

    path: str
    id_type: str
    shard_tokens: list[int]
    partition_keys: list[int]

    @classmethod
    def open(cls, path: str) -> TokenStore:
        """Open a store. Fails on a partially written store, which has no manifest."""
        with open_file(f"{path}/manifest.json") as manifest:
            return cls(path, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        keys = np.array([doc_id], np.int64)
        locations = self._locate(
            int(_get_partition_ids(keys, len(self.partition_keys))[0]), keys
        )
        if not locations.num_rows:
            return None
        with open_file(
            _shard_path(self.path, locations["shard"][0].as_py())
        ) as shard_file:
            return self._read_ids(shard_file, locations)

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Look up the distinct ``doc_id`` values in ``keys_df``, skipping null and unknown ids.

        Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
        (little-endian 32-bit integers).
        """
        shard_offsets = lengths_to_offsets(self.shard_tokens)

        def look_up_locations(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            return self._locate(key[0].as_py(), group["doc_id"].to_numpy())

        def fetch_tokens(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            with open_file(_shard_path(self.path, key[0].as_py())) as shard_file:
                for batch in (batch.sort_by("offset") for batch in batches):
                    for batch_slice in batch_slices(
                        batch["n_tokens"].to_numpy(), _IDS_PER_BATCH
                    ):
                        locations = batch[batch_slice]
                        ids = self._read_ids(shard_file, locations).astype("<u4")
                        yield pa.record_batch(
                            {
                                "doc_id": locations["doc_id"],
                                "start": shard_offsets[key[0].as_py()]
                                + locations["offset"].to_numpy(),
                                "n_tokens": locations["n_tokens"],
                                "ids": to_binary_array(
                                    ids,
                                    lengths_to_offsets(
                                        locations["n_tokens"].to_numpy()
                                    ),
                                ),
                            }
                        )

        doc_ids_df = keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        locations_df = _group_by_partition(
            doc_ids_df, len(self.partition_keys)
        ).applyInArrow(look_up_locations, _LOCATION_SCHEMA)
        return locations_df.groupBy("shard").applyInArrow(
            fetch_tokens, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _locate(self, partition_id: int, keys: np.ndarray) -> pa.Table:
        """Return the locations of ``keys`` from one index partition, omitting missing keys."""
        entries, is_stored = np.zeros(len(keys), _INDEX_ENTRY_DTYPE), np.zeros(
            len(keys), bool
        )
        if self.partition_keys[partition_id]:
            with open_file(_index_path(self.path, partition_id)) as index_file:
                entries = _read_entries(
                    index_file, self.partition_keys[partition_id], keys
                )
            is_stored = entries["fingerprint"] == mix64(keys)
        fields = (
            entries[name][is_stored].astype(np.int64)
            for name in ("shard", "offset", "length")
        )
        return pa.table(
            [keys[is_stored], *fields], ["doc_id", "shard", "offset", "n_tokens"]
        )

    def _read_ids(
        self, shard_file: pa.NativeFile, locations: pa.Table | pa.RecordBatch
    ) -> np.ndarray:
        """Read token ids with one read per contiguous range. Locations must be sorted by offset."""
        item_size = np.dtype(self.id_type).itemsize
        starts = locations["offset"].to_numpy() * item_size
        stops = starts + locations["n_tokens"].to_numpy() * item_size
        range_bounds = [0, *(np.flatnonzero(starts[1:] != stops[:-1]) + 1), len(starts)]
        chunks = (
            shard_file.read_at(stops[hi - 1] - starts[lo], starts[lo])
            for lo, hi in pairwise(range_bounds)
        )
        return np.frombuffer(b"".join(chunks), self.id_type)


def _read_entries(
    index_file: pa.NativeFile, n_slots: int, keys: np.ndarray
) -> np.ndarray:
    """Read the entries that ``keys`` hash to. A single key reads only the hash and one entry."""
    table_start = index_file.size() - n_slots * _INDEX_ENTRY_DTYPE.itemsize
    entry_size = _INDEX_ENTRY_DTYPE.itemsize
    slots = (
        PerfectHash.from_bytes(index_file.read_at(table_start, 0))
        .slots(keys)
        .clip(min=0)
    )
    min_slot = int(slots.min())
    max_slot = int(slots.max())
    buffer = index_file.read_at(
        (max_slot - min_slot + 1) * entry_size, table_start + min_slot * entry_size
    )
    return np.frombuffer(buffer, _INDEX_ENTRY_DTYPE)[slots - min_slot]


def _shard_path(path: str, shard_id: int) -> str:
    return f"{path}/shard-{shard_id:06d}.bin"


def _index_path(path: str, partition_id: int) -> str:
    return f"{path}/index-{partition_id:06d}.mph"


def _get_partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (mix64(keys) % n_partitions).view(np.int64)


def _group_by_partition(df: DataFrame, n_partitions: int):
    @F.arrow_udf("long")
    def index_partition(keys: pa.Array) -> pa.Array:
        return pa.array(_get_partition_ids(keys.to_numpy(), n_partitions))

    return df.withColumn("partition", index_partition("doc_id")).groupBy("partition")


def _write_shards(
    sharded_df: DataFrame, path: str, tokenizer_path: str, end_id: int, id_type: str
) -> DataFrame:
    """Stream documents, already partitioned by shard, to shard files and return their locations."""
    tokenizer_broadcast = broadcast_tokenizer(sharded_df.sparkSession, tokenizer_path)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_bounds = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
            for start, stop in pairwise([0, *shard_bounds.tolist(), batch.num_rows]):
                rows = batch[start:stop]
                yield from (
                    rows[batch_slice]
                    for batch_slice in text_batch_slices(
                        rows["text"], ENCODING_BATCH_BYTES
                    )
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in groupby(
            split_batches(batches), lambda batch: batch["shard"][0].as_py()
        ):
            tokens_written = 0
            with whole_file(_shard_path(path, shard_id)) as stream:
                for batch in shard_batches:
                    ids, offsets = get_worker_encoder(tokenizer_broadcast).encode(
                        batch["text"], end_id
                    )
                    stream.write(ids.astype(id_type))
                    yield pa.record_batch(
                        [
                            batch["doc_id"],
                            batch["shard"],
                            tokens_written + offsets[:-1],
                            np.diff(offsets),
                        ],
                        ["doc_id", "shard", "offset", "n_tokens"],
                    )
                    tokens_written += len(ids)

    return sharded_df.sortWithinPartitions("shard", "doc_id").mapInArrow(
        write_partition, _LOCATION_SCHEMA
    )


def _write_index(locations_df: DataFrame, path: str, n_partitions: int) -> DataFrame:
    """Write the index files and return the key count for each partition."""

    def write_partition(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        keys = group["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        fields = [group[name].to_numpy() for name in ("offset", "shard", "n_tokens")]
        entries = np.empty(len(keys), _INDEX_ENTRY_DTYPE)
        entries[perfect_hash.slots(keys)] = np.rec.fromarrays(
            [mix64(keys), *fields], _INDEX_ENTRY_DTYPE
        )
        with whole_file(_index_path(path, key[0].as_py())) as stream:
            stream.write(perfect_hash.to_bytes() + entries.tobytes())
        return pa.table({"partition": [key[0].as_py()], "keys": [len(keys)]})

    return _group_by_partition(locations_df, n_partitions).applyInArrow(
        write_partition, "partition long, keys long"
    )
