"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers (Zukowski et al., "Super-Scalar RAM-CPU
Cache Compression", 2006).

Each block stores 128 values as offsets from their minimum, bit-packed at a width that fits most of them. Values
that need more bits store their high bits in an exception list. All fields are little-endian:

    minimum     4 bytes
    width       1 byte
    exceptions  1 byte, the number of exceptions
    planes      16 bytes per bit plane, least significant first, each holding one bit of all 128 values
    patches     5 bytes per exception: its index in the block, then its bits above the width

The last block is padded by repeating its last value.
"""

import math

import numpy as np

from lakesmelt.llm.ragged import lengths_to_bounds, concat_ranges

BLOCK_SIZE = 128

_HEADER = np.dtype([("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_PLANE = np.dtype((np.void, BLOCK_SIZE // 8))
_PATCH = np.dtype([("place", "u1"), ("excess", "<u4")])


def pack(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode ``values`` and return the packed bytes and the byte offset of each block.

    Each block's bit width fits at least ``percentile`` percent of its values.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    percentile_values = np.sort(blocks, axis=1)[
        :, math.ceil(BLOCK_SIZE * percentile / 100) - 1
    ]
    headers["width"] = widths = np.frexp(percentile_values)[1].astype(np.uint32)

    high_bits = (blocks >> widths[:, None]).ravel()
    exception_idx = np.flatnonzero(high_bits != 0)
    patches = np.zeros(len(exception_idx), _PATCH)
    patches["place"], patches["excess"] = (
        exception_idx % BLOCK_SIZE,
        high_bits[exception_idx],
    )
    headers["exceptions"] = np.bincount(
        exception_idx // BLOCK_SIZE, minlength=len(blocks)
    )

    planes = np.empty((len(blocks), widths.max(initial=0)), _PLANE)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(blocks & (1 << bit) != 0, bitorder="little").view(
            _PLANE
        )
    sections = headers, planes[np.arange(planes.shape[1]) < widths[:, None]], patches

    section_ids, block_offsets = _compute_block_layout(headers)
    packed = np.empty(len(section_ids), np.uint8)
    for section_id, section in enumerate(sections):
        packed[section_ids == section_id] = section.view(np.uint8)
    return packed.tobytes(), block_offsets


def unpack(
    packed: bytes, block_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the values at indices ``[start, stop)``, using ``block_offsets`` to read only the required blocks."""
    block_offsets = block_offsets[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE)]
    if len(block_offsets) == 0:
        return np.empty(0, np.uint32)
    buffer = np.frombuffer(packed, np.uint8)
    headers = buffer[
        concat_ranges(block_offsets, np.full(len(block_offsets), _HEADER.itemsize))
    ].view(_HEADER)
    section_ids, _ = _compute_block_layout(headers)
    buffer = buffer[block_offsets[0] : block_offsets[0] + len(section_ids)]
    widths = headers["width"].astype(np.uint32)

    planes = np.zeros((len(headers), widths.max()), _PLANE)
    planes[np.arange(planes.shape[1]) < widths[:, None]] = buffer[
        section_ids == 1
    ].view(_PLANE)
    values = np.zeros(len(headers) * BLOCK_SIZE, np.uint32)
    for bit in reversed(range(planes.shape[1])):
        values <<= 1
        values |= np.unpackbits(planes[:, bit].copy().view(np.uint8), bitorder="little")

    patches = buffer[section_ids == 2].view(_PATCH)
    block_idx = np.repeat(np.arange(len(headers)), headers["exceptions"])
    values[block_idx * BLOCK_SIZE + patches["place"]] |= (
        patches["excess"] << widths[block_idx]
    )
    values += np.repeat(headers["minimum"], BLOCK_SIZE)
    return values[start % BLOCK_SIZE :][: stop - start]


def _compute_block_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the section id of each byte (0 = header, 1 = planes, 2 = patches) and the byte offset of each block."""
    counts = np.column_stack(
        [np.ones(len(headers), np.int64), headers["width"], headers["exceptions"]]
    )
    sizes = counts * [_HEADER.itemsize, _PLANE.itemsize, _PATCH.itemsize]
    section_ids = np.tile(np.arange(3, dtype=np.uint8), len(headers))
    return (
        np.repeat(section_ids, sizes.ravel()),
        lengths_to_bounds(sizes.sum(axis=1))[:-1],
    )
