"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block stores its minimum and bit-packs the deltas from it, using the bit width
needed for a chosen percentile of them. Larger deltas (exceptions) are *patched* from a list of positions and high bits.

A page is little-endian and has five sections:

1. Header: the magic bytes ``PFOR``, the number of values (32 bits), and the bytes per patch (8 bits).
2. Index: each block's minimum, bit plane offset and patch offset (32 bits each), followed by one row of totals.
   A block's bit width and patch count are the differences between its offsets and the next row's.
3. Bit planes of 16 bytes: bit 0 of a block's 128 deltas, then bit 1, and so on up to its bit width.
4. The position of each patch within its block (8 bits).
5. The high bits of each patch.
"""

import math
import struct

import numpy as np

from tillwise.functions.arrays import sizes_to_offsets

BLOCK_VALUES = 128
WIDTH_PERCENTILE = 90

_MAGIC = b"PFOR"
_HEADER_FORMAT = "<4sIB"
_PLANE_BYTES = BLOCK_VALUES // 8


def encode(values: np.ndarray, percentile: float = WIDTH_PERCENTILE) -> bytes:
    """Encode the values as a PFOR page, padding the last block by repeating the last value."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100.")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_VALUES)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, casting="safe", copy=False)
        .reshape(-1, BLOCK_VALUES)
    )
    sorted_blocks = np.sort(blocks)
    minimums = sorted_blocks[:, 0]
    bit_widths = np.frexp(
        sorted_blocks[:, math.ceil(BLOCK_VALUES * percentile / 100) - 1] - minimums
    )[1]
    deltas = blocks - minimums[:, None]
    deltas = deltas.astype(
        np.min_scalar_type((sorted_blocks[:, -1] - minimums).max(initial=0))
    )

    plane_offsets = sizes_to_offsets(bit_widths)
    planes = np.empty((plane_offsets[-1], _PLANE_BYTES), np.uint8)
    for bit in range(bit_widths.max(initial=0)):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        has_bit = bit_widths > bit
        packed = np.packbits(delta_bytes & (1 << bit % 8), bitorder="little").reshape(
            -1, _PLANE_BYTES
        )
        planes[plane_offsets[:-1][has_bit] + bit] = packed[has_bit]

    max_packed = ((np.int64(1) << bit_widths) - 1).astype(deltas.dtype)
    patch_blocks, patch_positions = np.divmod(
        np.flatnonzero(deltas > max_packed[:, None]), BLOCK_VALUES
    )
    patches = deltas[patch_blocks, patch_positions] >> bit_widths[patch_blocks]
    patch_bytes = np.min_scalar_type(patches.max(initial=0)).itemsize
    patch_offsets = sizes_to_offsets(np.bincount(patch_blocks, minlength=len(blocks)))
    index = np.column_stack([np.append(minimums, 0), plane_offsets, patch_offsets])
    sections = (
        index.astype("<u4"),
        planes,
        patch_positions.astype(np.uint8),
        patches.astype(f"<u{patch_bytes}"),
    )
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, _MAGIC, len(values), patch_bytes),
            *(section.tobytes() for section in sections),
        ]
    )


def decode(page: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, using the index to unpack only the blocks that contain them."""
    magic, num_values, patch_bytes = struct.unpack_from(_HEADER_FORMAT, page)
    if magic != _MAGIC:
        raise ValueError("This is not a page of patched frame-of-reference blocks.")
    index = np.frombuffer(
        page,
        "<u4",
        3 * (-(-num_values // BLOCK_VALUES) + 1),
        struct.calcsize(_HEADER_FORMAT),
    ).reshape(-1, 3)
    _, plane_count, patch_count = index[-1].tolist()
    body = np.frombuffer(
        page, np.uint8, offset=struct.calcsize(_HEADER_FORMAT) + index.nbytes
    )
    planes, patch_positions, patches = np.split(
        body, np.cumsum([plane_count * _PLANE_BYTES, patch_count])
    )
    if len(body) != plane_count * _PLANE_BYTES + patch_count * (1 + patch_bytes):
        raise ValueError("The page is not as long as its index says.")

    start, stop, _ = slice(start, stop).indices(num_values)
    first_block = start // BLOCK_VALUES
    minimums, plane_offsets, patch_offsets = index[
        first_block : -(-max(start, stop) // BLOCK_VALUES) + 1
    ].T
    bit_widths = np.diff(plane_offsets)
    planes = planes.reshape(-1, _PLANE_BYTES)
    blocks = np.zeros((len(bit_widths), BLOCK_VALUES), np.uint32)
    delta_bytes = np.zeros(blocks.shape, np.uint8)
    for bit in reversed(range(bit_widths.max(initial=0))):
        packed = (
            planes.take(plane_offsets[:-1] + bit, axis=0, mode="clip")
            * (bit_widths > bit)[:, None]
        )
        delta_bytes += delta_bytes + np.unpackbits(packed, bitorder="little").reshape(
            blocks.shape
        )
        if bit % 8 == 0:
            blocks = blocks << 8 | delta_bytes

    patch_blocks = np.repeat(np.arange(len(bit_widths)), np.diff(patch_offsets))
    patch_slice = slice(patch_offsets[0], patch_offsets[-1])
    blocks[patch_blocks, patch_positions[patch_slice]] |= (
        patches.view(f"<u{patch_bytes}")[patch_slice] << bit_widths[patch_blocks]
    )
    blocks += minimums[:-1, None]
    return blocks.ravel()[start % BLOCK_VALUES :][: max(stop - start, 0)]
