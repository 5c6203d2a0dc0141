"""Shingle sets and their SuperMinHash signatures (Ertl, 2017).

Standard MinHash gives each element an independent hash value for every signature slot. In SuperMinHash, each
element ranks the slots by a random permutation and uses ``rank + noise`` as its hash value. An element that is
the minimum in one slot is then less likely to be the minimum in another, which lowers the variance. Values are
generated in increasing order, so the computation stops early once every slot is filled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskmill.llm.batches import GOLDEN_RATIO_64, HashedWords, combine, mix64

# A hash value stores the rank in its high bits, followed by this many bits of noise.
NOISE_BITS = 40
_EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. Texts are near-duplicates if their shingle sets have at least ``percent`` Jaccard similarity.

    Signatures are split into the longest bands whose false negative rate at that threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    slots: int = 192
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or self.slots < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words and slots must be positive, and percent between 1 and 100"
            )

    @property
    def band_length(self) -> int:
        """Number of signature slots per LSH band."""
        threshold = self.percent / 100
        lengths = range(1, self.slots + 1)
        return max(
            (
                n
                for n in lengths
                if (1 - threshold**n) ** (self.slots // n) <= self.miss_rate
            ),
            default=1,
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket. Different bands do not share buckets."""
        num_bands = self.slots // self.band_length
        hashes = np.arange(num_bands, dtype=np.uint64) * np.uint64(GOLDEN_RATIO_64)
        for offset in range(0, num_bands * self.band_length, num_bands):
            hashes = mix64(hashes + signatures[:, offset : offset + num_bands])
        return hashes.view(np.int64)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer than ``shingle_words`` words yields one shingle of all its words, or none if it has no words.
    """
    words = HashedWords.of(texts)
    shingles = combine(words.hashes, range(shingle_words))
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            sorted_hashes = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            shingle_sets.append(
                combine(words.hashes[start:end], range(max(end - start, 1)))
            )
    return shingle_sets


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], num_slots: int
) -> np.ndarray:
    """Return one signature per set. The probability that two signatures match in a slot is the sets' Jaccard index.

    The Fisher-Yates shuffles are vectorized across all elements, one rank at a time. Large sets finish after
    the first rank, so permutations are only stored for the elements of small sets.
    """
    signatures = np.full((len(shingle_sets), num_slots), _EMPTY_SLOT)
    elements = np.concatenate(shingle_sets)
    set_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    col_idx = permutations = None
    for rank in range(num_slots):
        random_bits = mix64(elements + np.uint64((rank + 1) * GOLDEN_RATIO_64 % 2**64))
        swap_idx = rank + (
            (random_bits >> np.uint64(NOISE_BITS)).view(np.int64) * (num_slots - rank)
            >> (64 - NOISE_BITS)
        )
        hashes = (random_bits & np.uint64((1 << NOISE_BITS) - 1)) | np.uint64(
            rank << NOISE_BITS
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_idx * num_slots
            + (permutations[swap_idx, col_idx] if rank else swap_idx),
            hashes,
        )

        active_idx = np.flatnonzero((signatures.max(axis=1) == _EMPTY_SLOT)[set_idx])
        if not len(active_idx):
            break
        elements = elements[active_idx]
        set_idx = set_idx[active_idx]
        swap_idx = swap_idx[active_idx]
        if rank:
            col_idx = col_idx[active_idx]
        else:
            col_idx = np.arange(len(active_idx))
            permutations = np.empty(
                (num_slots, len(active_idx)), np.min_scalar_type(num_slots)
            )
            permutations[:] = np.arange(num_slots, dtype=permutations.dtype)[:, None]
        permutations[swap_idx, col_idx] = permutations[rank, col_idx]
    return signatures
