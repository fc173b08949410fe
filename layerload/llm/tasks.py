"""Helpers for operators that process Arrow batches with NumPy on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from layerload.session import create_scratch_folder
from layerload.sources.files import hadoop_path

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that it does not have to be installed there."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        file_system, path = hadoop_path(
            spark, f"{create_scratch_folder(spark)}/{package_dir.name}-modules.zip"
        )
        stream = file_system.create(path)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def iter_slices(offsets: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into (start, stop) slices that exceed ``target_size`` by at most their last segment."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start row, texts) chunks of about ``chunk_bytes``. Texts are never split; nulls become empty strings."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in iter_slices(lengths_to_offsets(lengths), chunk_bytes):
        yield start, texts[start:stop].fill_null("")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = pa.concat_arrays([texts]).buffers()[2]
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a contiguous array as a zero-copy Arrow binary array with one value per segment."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )
