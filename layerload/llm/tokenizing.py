"""Tokenize documents inside Spark tasks.

Most of a corpus consists of the same few hundred thousand words. If a tokenizer never merges across word boundaries,
texts are split at those boundaries and each distinct segment is encoded once per worker. The resulting token ids are
identical to those from encoding the full text.
"""

from __future__ import annotations

import json
import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from layerload.llm.tasks import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    ship_package,
    iter_text_chunks,
)

_CHUNK_BYTES = 2 << 20
_REMEMBERED_PIECES = 1_000_000
_LONGEST_REMEMBERED_BYTES = 32
_PIECES_PER_CALL = 24

# UTF-8 lead bytes that cannot start a whitespace character; Unicode spaces start with C2, E1, E2 or E3.
_BEGINS_WORD = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.array([byte in b'!"#$%&()*+,-./:;=?' for byte in range(256)])

# Tokenizer pipeline steps known to process the two sides of a split point independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _supports_per_word_encoding(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens = config["added_tokens"]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and any(
            supported.items() <= first_step.items()
            for supported in _WORD_PRE_TOKENIZERS
        )
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            _find_split_points(
                np.frombuffer(f"{token['content']}x".encode(), np.uint8)
            ).any()
            for token in added_tokens
        )
    )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points: spaces before a word and common punctuation marks after a letter."""
    is_split = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    punct_indices = np.flatnonzero((data[1:] > 0x20) & (data[1:] < 0x40)) + 1
    is_split[space_indices] = _BEGINS_WORD[data[space_indices + 1]]
    is_split[punct_indices] = (
        _IS_PUNCTUATION[data[punct_indices]] & _IS_LETTER[data[punct_indices - 1]]
    )
    return is_split


class _CachingEncoder:
    """Per-worker tokenizer with a bounded cache of token ids by text segment.

    The cache is stored in two Arrow arrays, which use a fraction of the memory of a dict.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._known_pieces = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        is_split = (
            _find_split_points(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        dict_encoded = to_binary_array(data, split_points).dictionary_encode()
        ids, segment_offsets = flatten_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            ids.view(np.uint32),
            segment_offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token ids as bytes, tokenizing only cache misses. Segments must be distinct."""
        match_indices = pc.index_in(self._known_pieces, segments)
        hit_indices = match_indices.drop_null().to_numpy()
        cached_ids = self._known_ids.filter(match_indices.is_valid())
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        new_segments = segments.take(miss_indices)
        new_ids = pa.array(self._tokenized(new_segments), pa.binary())
        self._remember(new_segments, new_ids)
        order = np.empty(len(segments), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(segments))
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _tokenized(self, segments: pa.Array) -> Iterator[bytes]:
        for segment_batch in batched(
            segments.cast(pa.string()).to_numpy(zero_copy_only=False), _PIECES_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                segment_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = array("I", encoding.ids).tobytes()
            word_ids = encoding.word_ids
            start = 0
            for index in range(len(segment_batch)):
                end = 4 * bisect_right(word_ids, index)
                yield ids[start:end]
                start = end

    def _remember(self, segments: pa.Array, ids: pa.Array) -> None:
        """Cache short segments until the cache is full. Frequent segments appear early, so nothing is evicted."""
        remaining_capacity = _REMEMBERED_PIECES - len(self._known_pieces)
        indices_to_cache = np.flatnonzero(
            pc.binary_length(segments).to_numpy() <= _LONGEST_REMEMBERED_BYTES
        )[: max(remaining_capacity, 0)]
        if len(indices_to_cache):
            self._known_pieces, self._known_ids = (
                pa.concat_arrays([self._known_pieces, segments.take(indices_to_cache)]),
                pa.concat_arrays([self._known_ids, ids.take(indices_to_cache)]),
            )


_get_worker_encoder = lru_cache(maxsize=1)(_CachingEncoder)


class DocumentEncoder:
    """Encode documents in Spark tasks using a ``tokenizers`` file, appending ``end_id`` to each document.

    The file is read on the driver and broadcast. The tokenizer adds no special tokens. Special token strings in a text
    map to their ids (the library default) unless ``special_as_text`` is set. Null text is encoded as an empty string.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, special_as_text: bool = False
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        ship_package(spark)
        self.end_id = end_id
        self.largest_id = max(end_id, max(tokenizer.get_vocab().values()))
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())
        self._special_as_text = special_as_text

    def encode(
        self, batch: pa.RecordBatch, text: str
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield (rows without the text column, token ids, row offsets) for each chunk of a few MB of text."""
        encoder = _get_worker_encoder(self._definition.value, self._special_as_text)
        for start_row, texts in iter_text_chunks(batch[text], _CHUNK_BYTES):
            ids, offsets = encoder.encode(texts)
            rows = batch.drop_columns([text]).slice(start_row, len(texts))
            yield rows, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )
        # Workers are reused across tasks and would otherwise retain the freed memory through all later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
