"""Text encoding with a ``tokenizers`` vocabulary, cached per distinct pre-token.

A tokenizer first splits text into pre-tokens, roughly words, and never merges across them. Most
pre-tokens are duplicates, so tasks split the text themselves, look the pre-tokens up in a cache,
and send only the misses to the library. The ids match the library's output for the full text.

Text is split only at boundaries that are unambiguous from the bytes alone. Elsewhere, such as in
numbers or scripts without spaces, adjacent pre-tokens stay joined and the library splits them.
"""

from __future__ import annotations

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airtime.llm.arrays import (
    SPACE,
    lengths_to_offsets,
    byte_lengths,
    concat_ranges,
    batch_slices,
    to_utf8_bytes,
)

# Bytes of text per encoding batch. Larger batches deduplicate better but need more memory.
ENCODING_BATCH_BYTES = 1 << 21

# Size limit for each worker's cache of pre-tokens and their ids.
_MEMORY_BYTES = 48 << 20

# Split pattern that keeps contractions, letters, single digits and symbols, and drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# UTF-8 lead bytes of non-ASCII whitespace and of Latin-1 letters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_LATIN_LEAD_BYTE = 0xC3


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_worker_encoder(tokenizer_broadcast: Broadcast) -> Encoder:
    """Return this worker's encoder for a broadcast vocabulary, cached across tasks."""
    if "encoder" not in tokenizer_broadcast.value:
        tokenizer_broadcast.value["encoder"] = Encoder(
            tokenizer_broadcast.value["definition"]
        )
    return tokenizer_broadcast.value["encoder"]


class Encoder:
    """Encodes text without added special tokens, truncation or padding. Treats null as empty."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _cuts_at_words(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        ambiguous_bytes = {token[0] for token in added_tokens} | set(
            _UNICODE_SPACE_LEAD_BYTES
        )
        self._word_starts = bytes(set(range(SPACE + 1, 256)) - ambiguous_bytes)
        self._punctuation = bytes(
            set(string.punctuation.encode()) - set(b"".join(added_tokens))
        )
        self._known = pa.array([], pa.string())
        self._known_ids = np.empty(0, np.uint32)
        self._known_bounds = lengths_to_offsets([])

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the unnormalized pre-tokens of all texts and each text's offsets into them."""
        rows = to_utf8_bytes(texts)
        buffer = b"".join(rows)
        text_offsets = lengths_to_offsets([len(row) for row in rows])
        is_boundary = np.zeros(len(buffer) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_at_words:
            data = np.frombuffer(buffer, np.uint8)
            is_whitespace = _byte_membership_mask(buffer, string.whitespace.encode())
            precedes_word = (
                is_whitespace[:-1]
                & _byte_membership_mask(buffer, self._word_starts)[1:]
            )
            is_letter = _byte_membership_mask(
                buffer, string.ascii_letters.encode()
            ).copy()
            is_letter[1:] |= (data[:-1] == _LATIN_LEAD_BYTE) & ~_byte_membership_mask(
                buffer, "×÷".encode()
            )[1:]
            is_boundary[:-2] |= precedes_word
            is_boundary[1:-1] |= precedes_word & (data[:-1] != SPACE)
            is_boundary[1:-1] |= (
                is_letter[:-1] & _byte_membership_mask(buffer, self._punctuation)[1:]
            )
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        pre_tokens = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(buffer)
        )
        return pre_tokens.dictionary_encode(), np.searchsorted(offsets, text_offsets)

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return np.fromiter(
            map(len, self._encodings(pre_tokens)), np.int64, len(pre_tokens)
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. If given, ``end_id`` follows each text."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        cache_indices = self._entries(pre_tokens.dictionary)
        starts = self._known_bounds[cache_indices]
        dictionary_indices = pre_tokens.indices.to_numpy()
        lengths = (self._known_bounds[cache_indices + 1] - starts)[dictionary_indices]
        ids = self._known_ids[concat_ranges(starts[dictionary_indices], lengths)]
        offsets = lengths_to_offsets(lengths)[text_offsets]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encodings(self, pre_tokens: pa.Array):
        for batch_slice in batch_slices(byte_lengths(pre_tokens) + 1, 1 << 12):
            batch = pre_tokens[batch_slice].to_pylist()
            yield from self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )

    def _entries(self, unique_pre_tokens: pa.Array) -> np.ndarray:
        """Return the cache index of each pre-token, encoding and caching any misses."""
        self._forget_latest()
        positions = pc.index_in(self._known, unique_pre_tokens).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(unique_pre_tokens), -1)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        ids, end_offsets = [], []
        for encoding in self._encodings(unique_pre_tokens.take(misses)):
            ids += encoding.ids
            end_offsets.append(len(ids))
        end_offsets = len(self._known_ids) + np.array(end_offsets, np.int64)
        self._known = pa.concat_arrays([self._known, unique_pre_tokens.take(misses)])
        self._known_ids = np.append(self._known_ids, np.array(ids, np.uint32))
        self._known_bounds = np.append(self._known_bounds, end_offsets)
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _forget_latest(self) -> None:
        """Evict the newest entries to fit the cache limit, as frequent pre-tokens appear early."""
        while self._known.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            n_retained = len(self._known) // 2
            self._known, self._known_bounds = (
                self._known[:n_retained],
                self._known_bounds[: n_retained + 1],
            )
            self._known_ids = self._known_ids[: self._known_bounds[-1]]


def _byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return np.frombuffer(data.translate(table.tobytes()), bool)


def _cuts_at_words(config: dict) -> bool:
    """Return whether word splitting is known to be safe for a tokenizer. Others get full texts."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return config[stage].get(steps_key, [config[stage]]) if config[stage] else []

    first_step, *other_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    word_split = {
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    if word_split.items() <= first_step.items():
        safe_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    elif not byte_level.items() <= first_step.items():
        return False
    unsupported_options = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        all(step in safe_normalizers for step in get_steps("normalizer", "normalizers"))
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and all(
            token["content"].split() == [token["content"]]
            and not any(map(token.get, unsupported_options))
            for token in config["added_tokens"]
        )
    )
