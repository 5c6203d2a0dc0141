"""Executor-side helpers for Arrow text batches: size-bounded slicing and 64-bit word hashing."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A ``bytes.translate`` table that lowercases ASCII letters and maps ASCII whitespace to spaces.
LOWERCASE_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

# Sized so that the arrays built from one slice fit in the CPU cache.
_SLICE_BYTES = 1 << 19
# Per-row overhead, so that slices of very short texts are also bounded.
_ROW_BYTES = 64


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices of whole rows. A slice can exceed ``limit`` only because of its last row."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slices_by_text_bytes(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES,
        target_bytes,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in slices_by_text_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list array, with one row per input array."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(_MIX_MULTIPLIERS[0])
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_MIX_MULTIPLIERS[1])
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return one hash per full sliding window, combining the hashes at the given ascending offsets."""
    num_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + num_windows]
        combined *= np.uint64(GOLDEN_RATIO_64)
    return combined


@dataclass(frozen=True)
class HashedWords:
    """Flattened word hashes for a batch of texts. The hashes for text i are ``hashes[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are the words' byte offsets in ``data``, where text i begins at ``origins[i]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = LOWERCASE_TABLE
    ) -> HashedWords:
        """Translate each text's bytes, split on spaces and hash the words. Null text produces no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(
            b" ".join([*encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        offsets = sizes_to_offsets([len(text) + 1 for text in encoded])
        starts, ends = (
            np.flatnonzero(np.diff(data != ord(" "), prepend=False)).reshape(-1, 2).T
        )
        return cls(
            _hash_ranges(data, starts, ends),
            np.searchsorted(starts, offsets),
            starts,
            ends,
            data,
            offsets,
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte chunks. ``data`` needs at least seven bytes of padding after the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = sizes_to_offsets(chunk_counts)
    byte_offsets = np.repeat(
        starts - 8 * chunk_offsets[:-1], chunk_counts
    ) + 8 * np.arange(chunk_offsets[-1])
    remaining_bytes = (np.repeat(ends, chunk_counts) - byte_offsets).astype(np.uint64)
    excess_bits = np.uint64(64) - np.uint64(8) * np.minimum(
        remaining_bytes, np.uint64(8)
    )
    chunk_hashes = mix64(
        (uint64_view[byte_offsets] << excess_bits)
        + remaining_bytes * np.uint64(GOLDEN_RATIO_64)
    )
    return mix64(
        np.diff(np.cumsum(chunk_hashes)[chunk_offsets[1:] - 1], prepend=np.uint64(0))
    )
