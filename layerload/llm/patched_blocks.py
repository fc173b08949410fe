"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block of 256 values is stored as deltas from the block minimum, bit-packed at the width needed for a given
percentile of the deltas. Larger deltas keep their low bits in place and store their position and high bits in exception
lists. Packed data is laid out in rows of eight 32-bit words, so a block of width w takes exactly w rows: value
``8 * i + lane`` starts at bit ``i * w`` of its lane.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from layerload.llm.tasks import lengths_to_offsets

LANES = 8
BLOCK = 32 * LANES
ROW_BYTES = 4 * LANES


class EncodedBlocks(NamedTuple):
    minimums: np.ndarray
    widths: np.ndarray
    exception_counts: np.ndarray
    rows: np.ndarray
    exception_positions: np.ndarray
    exception_highs: np.ndarray


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    vectors = np.ascontiguousarray(
        values.reshape(-1, 32, LANES).swapaxes(0, 1)
    ) & np.uint32((1 << width) - 1)
    rows = np.zeros((width, len(values), LANES), np.uint32)
    for i, vector in enumerate(vectors):
        row, shift = divmod(i * width, 32)
        rows[row] |= vector << shift
        if shift + width > 32:
            rows[row + 1] |= vector >> (32 - shift)
    return rows


def _unpack(rows: np.ndarray, width: int) -> np.ndarray:
    vectors = np.empty((32, rows.shape[1], LANES), np.uint32)
    for i in range(32):
        row, shift = divmod(i * width, 32)
        vectors[i] = rows[row] >> shift
        if shift + width > 32:
            vectors[i] |= rows[row + 1] << (32 - shift)
    return (vectors & np.uint32((1 << width) - 1)).swapaxes(0, 1).reshape(-1, BLOCK)


def _group_by_width(widths: np.ndarray):
    """Yield ``(width, block indices, row indices)`` for each nonzero bit width."""
    row_offsets = lengths_to_offsets(widths)
    for width in np.unique(widths[widths > 0]).tolist():
        block_idx = np.flatnonzero(widths == width)
        yield width, block_idx, row_offsets[block_idx] + np.arange(width)[:, None]


def encode_blocks(values: np.ndarray, percentile: float) -> EncodedBlocks:
    """Encode a non-empty array. A partial last block is padded by repeating its own values."""
    aligned_length = len(values) - len(values) % BLOCK
    if aligned_length < len(values):
        values = np.concatenate(
            [values[:aligned_length], np.resize(values[aligned_length:], BLOCK)]
        )
    blocks = values.reshape(-1, BLOCK)
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    rank = max(math.ceil(percentile / 100 * BLOCK) - 1, 0)
    widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank].astype(np.float64))[
        1
    ].astype(np.uint32)

    rows = np.empty((widths.sum(), LANES), np.uint32)
    for width, block_idx, row_idx in _group_by_width(widths):
        rows[row_idx] = _pack(deltas[block_idx], width)
    high_bits = (deltas >> widths[:, None]).ravel()
    exception_idx = np.flatnonzero(high_bits > 0)
    counts = np.bincount(exception_idx // BLOCK, minlength=len(blocks))
    return EncodedBlocks(
        minimums,
        widths,
        counts,
        rows,
        (exception_idx % BLOCK).astype(np.uint8),
        high_bits[exception_idx],
    )


def decode_blocks(blocks: EncodedBlocks) -> np.ndarray:
    """Decode all values, including any padding in the last block."""
    values = np.zeros((len(blocks.widths), BLOCK), np.uint32)
    for width, block_idx, row_idx in _group_by_width(blocks.widths):
        values[block_idx] = _unpack(blocks.rows[row_idx], width)
    exception_blocks = np.repeat(np.arange(len(values)), blocks.exception_counts)
    values[exception_blocks, blocks.exception_positions] |= (
        blocks.exception_highs.astype(np.uint32) << blocks.widths[exception_blocks]
    )
    values += blocks.minimums[:, None]
    return values.ravel()
