"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks. Each block has its minimum subtracted and is bit-packed at the width that
fits a given percentile of its values. The high bits of larger values are stored as exceptions. All
numbers are little-endian, and the sections are laid out in this order:

    header      the magic bytes, the number of values (8 bytes), and the bytes per exception (4)
    index       per block: its minimum, plane offset and exception offset (4 bytes each), followed by
                a sentinel entry marking the end of the last block
    planes      per block and bit of its width, lowest first: that bit of all 256 values (32 bytes)
    positions   per exception: its position within its block (1 byte)
    exceptions  per exception: the bits above its block's width
"""

import struct

import numpy as np

from forecourt.llm.arrays import sizes_to_offsets, segment_ids

MAGIC = b"PFR1"
HEADER_FORMAT = "<4sQI"
INDEX_ENTRY_DTYPE = np.dtype(
    [("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")]
)
BLOCK_SIZE = 256
PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode ``values`` so that at least ``percentile`` percent of each block fits without exceptions."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    values = np.asarray(values, np.uint32)
    blocks = np.concatenate(
        [values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)]
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    blocks -= sorted_blocks[:, :1]
    _, widths = np.frexp(
        sorted_blocks[:, int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1]
        - sorted_blocks[:, 0]
    )

    planes = np.empty((len(blocks), widths.max(initial=0), PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            (blocks & (1 << bit)) != 0, axis=1, bitorder="little"
        )
    high_bits = blocks >> widths.astype(np.uint32)[:, None]
    outliers = np.flatnonzero(high_bits != 0)
    exception_type = np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")

    index = np.zeros(len(blocks) + 1, INDEX_ENTRY_DTYPE)
    index["minimum"][:-1] = sorted_blocks[:, 0]
    index["plane"] = sizes_to_offsets(widths)
    index["exception"] = np.searchsorted(outliers, BLOCK_SIZE * np.arange(len(index)))
    used_planes = planes[np.arange(planes.shape[1]) < widths[:, None]]
    parts = (
        index,
        used_planes,
        (outliers % BLOCK_SIZE).astype(np.uint8),
        high_bits.ravel()[outliers].astype(exception_type),
    )
    return struct.pack(
        HEADER_FORMAT, MAGIC, len(values), exception_type.itemsize
    ) + b"".join(part.tobytes() for part in parts)


def decode(packed: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    magic, n_values, exception_bytes = struct.unpack_from(HEADER_FORMAT, packed)
    if magic != MAGIC:
        raise ValueError("These are not patched frame-of-reference blocks")
    start, stop, _ = slice(start, stop).indices(n_values)
    if start >= stop:
        return np.empty(0, np.uint32)
    offset = struct.calcsize(HEADER_FORMAT)
    index = np.frombuffer(
        packed, INDEX_ENTRY_DTYPE, -(-n_values // BLOCK_SIZE) + 1, offset
    )
    _, n_planes, n_exceptions = index[-1].tolist()
    planes = np.frombuffer(
        packed, np.uint8, n_planes * PLANE_BYTES, offset := offset + index.nbytes
    ).reshape(-1, PLANE_BYTES)
    positions = np.frombuffer(
        packed, np.uint8, n_exceptions, offset := offset + planes.nbytes
    )
    exceptions = np.frombuffer(
        packed, f"<u{exception_bytes}", n_exceptions, offset + positions.nbytes
    )

    index = index[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
    widths = np.diff(index["plane"])
    blocks = np.zeros((len(widths), BLOCK_SIZE), np.uint32)
    for bit in range(widths.max()):
        plane = (
            planes.take(index["plane"][:-1] + bit, axis=0, mode="clip")
            * (bit < widths)[:, None]
        )
        blocks |= (
            np.unpackbits(plane, axis=1, bitorder="little").astype(np.uint32) << bit
        )
    patches = slice(*index["exception"][[0, -1]])
    block_idx = segment_ids(np.diff(index["exception"]))
    blocks[block_idx, positions[patches]] |= (
        exceptions[patches].astype(np.uint32) << widths[block_idx]
    )
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]
