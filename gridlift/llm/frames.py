"""Patched frame-of-reference (PFOR) encoding of uint32 values (Zukowski et al. 2006), vectorised across blocks.

A block of 128 values is stored, little-endian, as:

- a 7-byte header: the minimum (4), the bit width (1), the number of exceptions (1) and the bytes per exception (1);
- ``width`` bit planes of 16 bytes: plane ``b`` holds bit ``b`` of every value after subtracting the minimum;
- for each exception (a value too large for the width): its index in the block (1) and its overflow bits.
"""

from __future__ import annotations

import math

import numpy as np

from gridlift.llm.texts import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """View ``data`` as overlapping records, one per byte offset, so a single index reads or writes a whole record."""
    return np.ndarray(max(0, len(data) - size + 1), f"V{size}", data, strides=(1,))


def _patch_offsets(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception."""
    counts = headers["exceptions"].astype(np.int64)
    block_indices = np.repeat(np.arange(len(headers)), counts)
    patch_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + _BIT_PLANE_BYTES * headers["width"].astype(np.int64)
    )
    return block_indices, patch_starts[block_indices] + concat_ranges(
        np.zeros_like(counts), counts
    ) * (1 + headers["patch_bytes"][block_indices])


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and the block offsets, including the end offset of the last block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. The last block is padded by
    repeating the last value.
    """
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
    blocks = padded.astype(np.uint32, copy=False).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    widths = _bit_lengths(
        sorted_blocks[:, max(1, math.ceil(BLOCK_SIZE * percentile / 100)) - 1]
        - sorted_blocks[:, 0]
    )
    overflow = (deltas >> widths[:, None].astype(np.uint32)).ravel()
    exceptions = np.flatnonzero(overflow != 0)
    counts = np.bincount(exceptions // BLOCK_SIZE, minlength=len(blocks))
    patch_bytes = (
        _bit_lengths(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - widths + 7
    ) // 8
    headers = np.rec.fromarrays(
        [sorted_blocks[:, 0], widths, counts, patch_bytes], dtype=_HEADER_DTYPE
    )

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + _BIT_PLANE_BYTES * widths + counts * (1 + patch_bytes)
    )
    starts = offsets[:-1]
    data = np.empty(offsets[-1], np.uint8)
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts] = np.frombuffer(
        headers.tobytes(), f"V{_HEADER_DTYPE.itemsize}"
    )
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8).ravel()
        has_plane = widths > bit
        planes = np.packbits(delta_bytes & (1 << bit % 8), bitorder="little").view(
            f"V{_BIT_PLANE_BYTES}"
        )
        _sliding_windows(data, _BIT_PLANE_BYTES)[
            starts[has_plane] + _HEADER_DTYPE.itemsize + bit * _BIT_PLANE_BYTES
        ] = planes[has_plane]
    block_indices, patch_offsets = _patch_offsets(headers, starts)
    data[patch_offsets] = exceptions % BLOCK_SIZE
    for byte in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes[block_indices] > byte
        data[patch_offsets[has_byte] + 1 + byte] = (
            overflow[exceptions[has_byte]] >> 8 * byte & 0xFF
        )
    return data, offsets


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets in ``data``."""
    headers = _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts].view(_HEADER_DTYPE)
    widths = headers["width"].astype(np.uint32)
    max_width = int(widths.max(initial=0))
    values = np.zeros(len(starts) * BLOCK_SIZE, np.uint32)
    for low_bit in range(0, max_width, 8):
        delta_bytes = np.zeros(len(values), np.uint8)
        for bit in range(low_bit, min(low_bit + 8, max_width)):
            has_plane = widths > bit
            planes = np.zeros(len(starts), f"V{_BIT_PLANE_BYTES}")
            planes[has_plane] = _sliding_windows(data, _BIT_PLANE_BYTES)[
                starts[has_plane] + _HEADER_DTYPE.itemsize + bit * _BIT_PLANE_BYTES
            ]
            delta_bytes |= np.unpackbits(
                planes.view(np.uint8), bitorder="little"
            ) * np.uint8(1 << bit - low_bit)
        values |= delta_bytes.astype(np.uint32) << low_bit
    block_indices, patch_offsets = _patch_offsets(headers, starts)
    overflow = np.zeros(len(patch_offsets), np.uint32)
    for byte in range(headers["patch_bytes"].max(initial=0)):
        has_byte = headers["patch_bytes"][block_indices] > byte
        overflow[has_byte] |= (
            data[patch_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    values[block_indices * BLOCK_SIZE + data[patch_offsets]] |= (
        overflow << widths[block_indices]
    )
    return (values.reshape(-1, BLOCK_SIZE) + headers["minimum"][:, None]).ravel()
