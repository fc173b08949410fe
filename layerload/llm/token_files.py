"""Binary storage for a corpus of token ids, using patched frame-of-reference (PFOR) blocks that allow random access.

Documents are never split across ``.pfor`` files. Each file has the following sections, all little-endian:

    packed rows          32 bytes each
    exception positions  one byte each
    exception high bits  one, two or four bytes each
    block index          per block, plus an end sentinel: row offset, exception offset, minimum
    document index       per document: id, id validity flag, token count
    footer               the counts needed to locate the sections, and the magic bytes

Tasks write the files directly, with the task attempt id in the file name, and Spark commits the file list as the
Parquet table ``_manifest``. Only files in the manifest are read, so orphaned files from lost executors are ignored.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.llm.frames import with_prefix_sum
from layerload.llm.patched_blocks import (
    BLOCK,
    LANES,
    ROW_BYTES,
    EncodedBlocks,
    decode_blocks,
    encode_blocks,
)
from layerload.llm.tasks import (
    to_binary_array,
    lengths_to_offsets,
    ship_package,
    iter_slices,
)
from layerload.llm.tokenizing import DocumentEncoder
from layerload.sources.files import qualify_path

_MAGIC = b"PFORIDS1"
_FOOTER = struct.Struct("<5Q8s")
_BLOCK_ENTRY = np.dtype([("row", "<u4"), ("exception", "<u4"), ("minimum", "<u4")])
_DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = (
    "part int, number int, file string, n_documents long, n_tokens long, n_bytes long"
)
_TOKENS_PER_READ = 1 << 20

# Length of the text prefix used to range-partition rows with the same id. A prefix keeps the range bounds small.
_RANGE_KEY_CHARS = 64


class TokenFileWriter:
    """Streams documents to a single file. Only the indexes and exception lists are buffered in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.n_tokens = self.n_documents = 0
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, np.uint32)
        self._blocks: list[EncodedBlocks] = []
        self._documents: list[np.ndarray] = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            np.diff(offsets),
        ]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_ENTRY))
        self.n_tokens += len(token_ids)
        self.n_documents += len(doc_ids)
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        blocks = EncodedBlocks(*map(np.concatenate, zip(*self._blocks, strict=True)))
        columns = [
            lengths_to_offsets(blocks.widths),
            lengths_to_offsets(blocks.exception_counts),
            np.append(blocks.minimums, 0),
        ]
        index = np.rec.fromarrays(columns, dtype=_BLOCK_ENTRY)
        high_itemsize = np.min_scalar_type(
            blocks.exception_highs.max(initial=0)
        ).itemsize
        high_bits = blocks.exception_highs.astype(f"<u{high_itemsize}")
        for section in (blocks.exception_positions, high_bits, index, *self._documents):
            self._stream.write(section.tobytes())
        self._stream.write(
            _FOOTER.pack(
                index["row"][-1],
                len(high_bits),
                high_itemsize,
                len(index),
                self.n_documents,
                _MAGIC,
            )
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        if len(token_ids):
            blocks = encode_blocks(token_ids, self._percentile)
            self._stream.write(blocks.rows.astype("<u4", copy=False).tobytes())
            self._blocks.append(blocks._replace(rows=np.empty(0)))


class TokenFile:
    """Random-access reader for a single token file. Data loaders can use it without a Spark session."""

    def __init__(self, stream: pa.NativeFile):
        footer = stream.read_at(_FOOTER.size, max(stream.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        num_rows, num_exceptions, high_itemsize, num_entries, num_documents, _ = (
            _FOOTER.unpack(footer)
        )
        sizes = [
            num_rows * ROW_BYTES,
            num_exceptions,
            num_exceptions * high_itemsize,
            num_entries * _BLOCK_ENTRY.itemsize,
        ]
        self._positions_at, self._highs_at, self._index_at, documents_offset = (
            itertools.accumulate(sizes)
        )
        self._stream = stream
        self._high_type = f"<u{high_itemsize}"
        self.documents = self._items(
            documents_offset, _DOCUMENT_ENTRY, 0, num_documents
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        first_block = start // BLOCK
        index = self._items(
            self._index_at, _BLOCK_ENTRY, first_block, -(-stop // BLOCK) + 1
        )
        row_range = index["row"][[0, -1]].tolist()
        exception_range = index["exception"][[0, -1]].tolist()
        blocks = EncodedBlocks(
            minimums=index["minimum"][:-1],
            widths=np.diff(index["row"]),
            exception_counts=np.diff(index["exception"]),
            rows=self._items(0, ("<u4", LANES), *row_range),
            exception_positions=self._items(self._positions_at, "u1", *exception_range),
            exception_highs=self._items(
                self._highs_at, self._high_type, *exception_range
            ),
        )
        return decode_blocks(blocks)[
            start - first_block * BLOCK : stop - first_block * BLOCK
        ]

    def _items(self, section_offset: int, dtype, start: int, stop: int) -> np.ndarray:
        size = np.dtype(dtype).itemsize
        return np.frombuffer(
            self._stream.read_at((stop - start) * size, section_offset + start * size),
            np.dtype(dtype),
        )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@"))


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    percentile: float = 90.0,
    file_tokens: int = 1 << 25,
) -> None:
    """Tokenize each document in full and write the token ids to a new folder, in ascending document id order.

    Each block's bit width is chosen to fit ``percentile`` percent of its values. The writer rolls over to a new file
    after reaching ``file_tokens`` tokens. The folder must be on storage accessible to both Spark and Arrow, such as
    HDFS, S3 or a shared mount.

    A null or empty text is stored as just the end-of-document token. Null ids sort first, and rows with the same id
    are all stored, ordered by text. Empty input produces an empty manifest. Other columns are ignored.
    """
    folder = qualify_path(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (file_system, path) = TaskContext.get(), _resolve_filesystem(folder)
        chunks = (chunk for batch in batches for chunk in encoder.encode(batch, "text"))
        for file_index, first_chunk in enumerate(chunks):
            file_name = f"tokens-{task.partitionId():07d}-{file_index:05d}-{task.taskAttemptId()}.pfor"
            with file_system.open_output_stream(f"{path}/{file_name}") as stream:
                writer = TokenFileWriter(stream, percentile)
                for rows, token_ids, offsets in itertools.chain([first_chunk], chunks):
                    writer.add(rows["doc_id"], token_ids, offsets)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
                stats = {
                    "n_documents": [writer.n_documents],
                    "n_tokens": [writer.n_tokens],
                    "n_bytes": [stream.tell()],
                }
            file_info = {
                "part": np.int32([task.partitionId()]),
                "number": np.int32([file_index]),
                "file": [file_name],
            }
            yield pa.record_batch(file_info | stats)

    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    partitioned = rows.repartitionByRange(
        "doc_id", F.substring("text", 1, _RANGE_KEY_CHARS)
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/_manifest/files"
    )


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest: one row per file with its sizes and ``start``, the file's token offset in the corpus."""
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/_manifest/files")
    return with_prefix_sum(files, "start", F.col("n_tokens"), [], "part", ["number"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (corpus token offset) and ``ids`` as little-endian uint32."""
    folder = qualify_path(spark, folder)
    ship_package(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder)
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            with file_system.open_input_file(
                f"{path}/{manifest_row['file']}"
            ) as stream:
                reader = TokenFile(stream)
                offsets = lengths_to_offsets(reader.documents["n_tokens"])
                for start, stop in iter_slices(offsets, _TOKENS_PER_READ):
                    entries, token_ids = reader.documents[start:stop], reader.ids(
                        int(offsets[start]), int(offsets[stop])
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                entries["doc_id"].copy(), mask=~entries["has_id"]
                            ),
                            "start": manifest_row["start"] + offsets[start:stop],
                            "ids": to_binary_array(
                                token_ids.astype("<u4", copy=False),
                                offsets[start : stop + 1] - offsets[start],
                            ),
                        }
                    )

    files = list_token_files(spark, folder).select("file", "start")
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )
