"""Vectorized word splitting, shingle hashing and code point extraction within a task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    sliding_uint64_view,
    keep_first_bytes,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE, LINE_FEED = 0x20, 0x0A

# Texts are processed in slices that fit in the CPU cache. An oversized text gets its own slice.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 11

SHINGLE_MULTIPLIER = 0x9E3779B97F4A7C15


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes for a text array, or ``size`` elements for a list array."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    offsets = sizes_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(stop_by_size, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_slices`` to the column ``by``."""
    for batch in batches:
        for row_slice in iter_slices(batch[by], size):
            yield batch[row_slice]


def dedup_within_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on ``doc`` and ``variant``, keeping the first row."""
    for batch in batches:
        is_first = ~batch.select(["doc", "variant"]).to_pandas().duplicated().to_numpy()
        yield batch if is_first.all() else batch.filter(is_first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of the texts, each followed by a line feed. Null is treated as empty."""
    empty, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    return from_binary_array(
        pc.binary_join_element_wise(
            texts.cast(empty.type).fill_null(b""), empty, line_feed
        )
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode the texts to strings. Null is treated as empty, and invalid UTF-8 is replaced with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and offsets of the texts."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, sizes_to_offsets(np.fromiter(map(len, texts), np.int64))


def shingle_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the shingle of ``length`` words starting at each word. Text boundaries are ignored."""
    hashes = word_hashes.copy()
    for step in range(1, length):
        hashes *= SHINGLE_MULTIPLIER
        hashes[:-step] += word_hashes[step:]
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts concatenated in ``data``.

    Text ``i`` covers bytes ``bounds[i]:bounds[i + 1]`` and words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> "Words":
        """Split an Arrow array of texts into words, optionally lowercasing ASCII letters."""
        return cls.within(*text_bytes(pc.ascii_lower(texts) if lower_case else texts))

    @classmethod
    def within(cls, data: np.ndarray, bounds: np.ndarray) -> "Words":
        """Split a byte buffer into words. Each text must end in whitespace."""
        edges = np.flatnonzero(np.diff(_is_word_byte(data), prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            keep_first_bytes(uint64_view[self.starts], lengths)
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunk_hashes = mix64(
            keep_first_bytes(
                uint64_view[self.starts[word_idx] + chunk_offsets],
                lengths[word_idx] - chunk_offsets,
            )
        )
        np.add.at(hashes, word_idx, mix64(chunk_hashes + chunk_offsets.view(np.uint64)))
        return mix64(hashes)

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes and offsets of the words, each followed by a single space."""
        keep_mask = _is_word_byte(self.data)
        data = self.data.copy()
        keep_mask[self.ends] = True
        data[self.ends] = SPACE
        return data[keep_mask], sizes_to_offsets(self.ends - self.starts + 1)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != SPACE) & ((data < 0x09) | (data > 0x0D))
