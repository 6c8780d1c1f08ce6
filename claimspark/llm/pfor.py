"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block's minimum is subtracted, and the residuals are
bit-packed at the width of the block's 90th percentile. The high bits of larger values are stored in
an exception list. A block offset index lets readers decode any range without reading other blocks.

The binary layout is little-endian, with sections in this order:

- header: the value count, and the byte width of an exception's high bits
- index: each block's minimum, bit plane offset and exception offset; a final entry holds the totals
- bit planes: for each block, 16 bytes per bit of its width, least significant bit first
- exceptions: all in-block positions, one byte each, followed by all their high bits
"""

from __future__ import annotations

import numpy as np

from claimspark.llm.ragged import sizes_to_offsets

BLOCK = 128
PERCENTILE = 90

_HEADER = np.dtype([("values", "<u4"), ("high_bytes", "<u4")])
_INDEX = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])
_PLANE = np.dtype(f"V{BLOCK // 8}")


def pack(values: np.ndarray, percentile: int = PERCENTILE) -> bytes:
    """Encode up to 2**32 - 1 values."""
    blocks = np.empty((-(-len(values) // BLOCK), BLOCK), "<u4")
    blocks.ravel()[: len(values)] = values
    if remainder := len(values) % BLOCK:
        blocks[-1, remainder:] = blocks[-1, :remainder].min()
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    widths = np.frexp(sorted_blocks[:, (BLOCK - 1) * percentile // 100] - minimum)[1]
    blocks -= minimum[:, None]

    max_packable = ((1 << widths.astype(np.int64)) - 1).astype(np.uint32)
    exceptions = np.flatnonzero(blocks > max_packable[:, None])
    block_ids = exceptions // BLOCK
    high_bits = blocks.ravel()[exceptions] >> widths[block_ids].astype(np.uint32)
    high_bits = high_bits.astype(
        np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")
    )

    index = np.zeros(len(blocks) + 1, _INDEX)
    index["minimum"][:-1] = minimum
    index["plane"] = sizes_to_offsets(widths)
    index["exception"] = sizes_to_offsets(np.bincount(block_ids, minlength=len(blocks)))
    planes = np.empty(index["plane"][-1], _PLANE)
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            byte_lane = (blocks >> bit).astype(np.uint8)
        active_blocks = np.flatnonzero(widths > bit)
        bits = np.packbits(byte_lane & (1 << bit % 8), bitorder="little")
        planes[index["plane"][active_blocks] + bit] = bits.view(_PLANE)[active_blocks]

    header = np.array((len(values), high_bits.itemsize), _HEADER)
    sections = (header, index, planes, (exceptions % BLOCK).astype(np.uint8), high_bits)
    return b"".join(section.tobytes() for section in sections)


def unpack(
    data: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in the range ``[start, stop)``, or all values by default."""
    reader = ArrayReader(data)
    n_values, high_bytes = reader.take(_HEADER, 1)[0].item()
    index = reader.take(_INDEX, -(-n_values // BLOCK) + 1)
    planes = reader.take(_PLANE, index["plane"][-1])
    positions = reader.take("u1", index["exception"][-1])
    high_bits = reader.take(f"<u{high_bytes}", index["exception"][-1])

    stop = n_values if stop is None else min(stop, n_values)
    if start >= stop:
        return np.empty(0, "<u4")
    index = index[start // BLOCK : -(-stop // BLOCK) + 1]
    widths = np.diff(index["plane"])
    blocks = np.zeros((len(widths), BLOCK), "<u4")
    for first_bit in range(0, widths.max(), 8):
        byte_lane = np.zeros(blocks.size, np.uint8)
        for bit in range(first_bit, min(first_bit + 8, widths.max())):
            plane = np.zeros(len(widths), _PLANE)
            active_blocks = np.flatnonzero(widths > bit)
            plane[active_blocks] = planes[index["plane"][active_blocks] + bit]
            byte_lane |= np.unpackbits(plane.view(np.uint8), bitorder="little") * (
                1 << bit - first_bit
            )
        blocks.view(np.uint8).ravel()[first_bit // 8 :: 4] = byte_lane

    exceptions = slice(index["exception"][0], index["exception"][-1])
    block_ids = np.repeat(np.arange(len(widths)), np.diff(index["exception"]))
    blocks.ravel()[block_ids * BLOCK + positions[exceptions]] |= (
        high_bits[exceptions] << widths[block_ids]
    )
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()[start % BLOCK :][: stop - start]


class ArrayReader:
    """Zero-copy reader for consecutive arrays in a byte buffer."""

    def __init__(self, data: bytes | memoryview) -> None:
        self.rest = memoryview(data)

    def take(self, dtype: np.dtype | str, count: int) -> np.ndarray:
        """Read the next ``count`` values. Raises ``ValueError`` if the buffer is too short."""
        values = np.frombuffer(self.rest, dtype, count)
        self.rest = self.rest[values.nbytes :]
        return values
