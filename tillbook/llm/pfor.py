"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit ids (Zukowski et al., ICDE 2006).

Ids are encoded in blocks of 128. Each block stores its minimum and each id's delta from it, bit-packed at the width
needed for a given percentile of the block. Deltas that overflow this width store their high bits in an exception list.

A segment has the following layout, with all integers little-endian:

================  =====================================================================================
header            ``PFOR``, id count, exception count (4 bytes each), bytes per exception high part (1)
block index       per block: minimum, first bit plane, first exception (4 bytes each), bit width (1)
bit planes        per block and bit, least significant first: that bit of all 128 deltas (16 bytes)
exception slots   per exception: its position within its block (1 byte)
exception highs   per exception: the bits of its delta above the bit width
================  =====================================================================================
"""

import struct

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

BLOCK_SIZE = 128
MAGIC = b"PFOR"
HEADER = struct.Struct("<4sIIB")
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("first_plane", "<u4"),
        ("first_exception", "<u4"),
        ("width", "u1"),
    ]
)

_PLANE_BYTES = BLOCK_SIZE // 8


def pack(ids: np.ndarray, percentile: float = 0.9) -> bytes:
    """Encode ids as a segment. Each block's bit width fits at least the fraction ``percentile`` of its deltas."""
    blocks = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimums = sorted_blocks[:, 0]
    percentile_deltas = (
        sorted_blocks[:, max(int(np.ceil(percentile * BLOCK_SIZE)) - 1, 0)] - minimums
    )
    widths = np.frexp(percentile_deltas.astype(np.float64))[1].astype(np.uint32)
    deltas = blocks - minimums[:, None]

    planes = np.empty((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for shift in range(0, planes.shape[1], 8):
        byte = (deltas >> np.uint32(shift)).astype(np.uint8)
        for bit in range(shift, min(shift + 8, planes.shape[1])):
            planes[:, bit] = np.packbits(
                byte & np.uint8(1 << bit - shift), bitorder="little"
            ).reshape(-1, _PLANE_BYTES)

    overflow = (deltas >> widths[:, None]).ravel()
    exceptions = np.flatnonzero(overflow != 0)
    high_bits = overflow[exceptions]
    high_dtype = np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")

    index = np.empty(len(blocks), INDEX_ENTRY_DTYPE)
    index["minimum"], index["width"], index["first_plane"] = (
        minimums,
        widths,
        lengths_to_offsets(widths)[:-1],
    )
    index["first_exception"] = np.searchsorted(
        exceptions, np.arange(len(blocks)) * BLOCK_SIZE
    )
    used_planes = planes[np.arange(planes.shape[1]) < widths[:, None]]
    sections = [
        index,
        used_planes,
        (exceptions % BLOCK_SIZE).astype(np.uint8),
        high_bits.astype(high_dtype),
    ]
    header = HEADER.pack(MAGIC, len(ids), len(exceptions), high_dtype.itemsize)
    return b"".join([header, *(section.tobytes() for section in sections)])


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)`` of a segment. Only the blocks in that range are decoded."""
    magic, n_ids, n_exceptions, high_itemsize = HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("These bytes are not a segment of token ids.")
    stop = n_ids if stop is None else min(stop, n_ids)
    if start >= stop:
        return np.zeros(0, np.uint32)
    full_index = np.frombuffer(
        segment, INDEX_ENTRY_DTYPE, -(-n_ids // BLOCK_SIZE), HEADER.size
    )
    planes_offset = HEADER.size + full_index.nbytes
    slots_offset = (
        planes_offset
        + (int(full_index["first_plane"][-1]) + int(full_index["width"][-1]))
        * _PLANE_BYTES
    )
    planes = np.frombuffer(
        segment, np.uint8, slots_offset - planes_offset, planes_offset
    ).reshape(-1, _PLANE_BYTES)
    slots = np.frombuffer(segment, np.uint8, n_exceptions, slots_offset)
    high_bits = np.frombuffer(
        segment, f"<u{high_itemsize}", n_exceptions, slots_offset + n_exceptions
    )

    start_block = start // BLOCK_SIZE
    stop_block = -(-stop // BLOCK_SIZE)
    index = full_index[start_block:stop_block]
    blocks = _unpack_low_bits(planes[index["first_plane"][0] :], index["width"])
    exception_offsets = np.append(full_index["first_exception"], n_exceptions)[
        start_block : stop_block + 1
    ]
    block_ids = lengths_to_segment_ids(np.diff(exception_offsets))
    exception_slice = slice(exception_offsets[0], exception_offsets[-1])
    blocks.ravel()[block_ids * BLOCK_SIZE + slots[exception_slice]] |= (
        high_bits[exception_slice].astype(np.uint32) << index["width"][block_ids]
    )
    blocks += index["minimum"][:, None]
    return blocks.ravel()[
        start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE
    ]


def _unpack_low_bits(planes: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Unpack the low bits of consecutive blocks. ``planes`` must start at the first block's first bit plane."""
    padded_planes = np.zeros((len(widths), widths.max(), _PLANE_BYTES), np.uint8)
    padded_planes[np.arange(widths.max()) < widths[:, None]] = planes[: widths.sum()]
    blocks = np.zeros(len(widths) * BLOCK_SIZE, np.uint32)
    for shift in range(0, padded_planes.shape[1], 8):
        byte = np.zeros(len(blocks), np.uint8)
        for bit in range(shift, min(shift + 8, padded_planes.shape[1])):
            byte |= np.unpackbits(padded_planes[:, bit], bitorder="little") * np.uint8(
                1 << bit - shift
            )
        blocks |= byte.astype(np.uint32) << np.uint32(shift)
    return blocks.reshape(-1, BLOCK_SIZE)
