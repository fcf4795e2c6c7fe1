"""b-bit MinHash (Li and König, 2010): shingle set signatures and Jaccard similarity estimation."""

import math
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

from patronage.session import ship_to_executors

ship_to_executors(__name__)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection using MinHash and locality-sensitive hashing (LSH).

    Each text is ASCII-lowercased and converted to a set of shingles of ``shingle_words`` words; a shorter
    text is a single shingle. Near-duplicates have a Jaccard similarity of at least ``percent`` percent.

    Two texts are a candidate pair if all their min-hashes match in one of the ``bands``. A signature keeps
    ``bits`` bits of each min-hash, and a candidate is dropped if its estimated similarity is more than
    ``margin`` standard errors below the threshold. With the defaults, the false negative rate is about
    four in a million at exactly 80% similarity, and under one in a hundred million at 85%. A lower
    ``percent`` needs more bands or shorter ones.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_length: int = 6
    bits: int = 2
    margin: float = 5.0
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_length) < 1:
            raise ValueError(
                "Shingles need a word, and there must be a band with a minimum in it."
            )
        if not (0 < self.percent <= 100 and 1 <= self.bits <= 32):
            raise ValueError(
                "The similarity must be 1 to 100 percent, and a minimum keeps 1 to 32 bits."
            )

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle set size, packed signature and LSH band keys, or ``(0, None, None)`` for an empty set."""
        hashes = self._shingle_hashes(text)
        if not len(hashes):
            return 0, None, None
        permutation_factors, band_factors = self._factors
        values = (hashes >> 32).astype(np.uint32) | 1
        min_hashes = np.full(len(permutation_factors), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                values[start : start + _SHINGLE_BATCH_SIZE, None] * permutation_factors
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # Mix before truncating, because a product's low bits depend only on the low bits of its factors.
        min_hashes = _mix_hash_bits(min_hashes.astype(np.uint64))
        bit_planes = np.zeros(
            (self.bits, 64 * math.ceil(len(min_hashes) / 64)), np.uint8
        )
        bit_planes[:, : len(min_hashes)] = (
            min_hashes >> np.arange(self.bits, dtype=np.uint64)[:, None] & 1
        )
        band_keys = (min_hashes * band_factors).reshape(self.bands, -1).sum(axis=1)
        return len(hashes), np.packbits(bit_planes).tobytes(), band_keys.view(np.int64)

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        """Unpack signatures into an array indexed by text, bit plane and 64-bit word."""
        num_words = math.ceil(self._minima / 64)
        return np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), self.bits, num_words
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from unpacked signatures, correcting for random b-bit collisions."""
        num_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(left ^ right, axis=-2)
        ).sum(axis=-1)
        return 1 - num_mismatches / (self._minima * (1 - 0.5**self.bits))

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact comparison."""
        threshold = self.percent / 100
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - threshold) * no_collision_prob
        return (
            threshold
            - self.margin
            * math.sqrt(mismatch_prob * (1 - mismatch_prob) / self._minima)
            / no_collision_prob
        )

    def look_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.estimate(left, right) >= self.lowest_estimate

    def spanning_links(
        self,
        groups: list[int],
        blocks: list[int],
        signatures: list[bytes],
        texts: list[bytes],
    ) -> list[tuple[int, int]]:
        """Return ``(group, root)`` edges merging groups linked by near-duplicates. The first group stays a root.

        Texts in the same block are treated as already compared. Other pairs with similar signatures are
        compared on their full shingle sets, unless they are already in the same component.
        """
        roots = np.array(groups)
        block_ids = np.array(blocks)
        unpacked = self.unpack(signatures)
        get_shingles = cache(lambda index: self._shingles(texts[index]))
        for i in range(len(texts) - 1):
            candidates = (
                np.flatnonzero(
                    (roots[i:] != roots[i]) & (block_ids[i:] != block_ids[i])
                )
                + i
            )
            for j in candidates[
                self.look_alike(unpacked[i], unpacked[candidates])
            ].tolist():
                if roots[j] != roots[i] and self._are_near_copies(
                    get_shingles(i), get_shingles(j)
                ):
                    target, source = (j, i) if roots[j] == roots[0] else (i, j)
                    roots[roots == roots[source]] = roots[target]
        return sorted(
            {edge for edge in zip(groups, roots.tolist()) if edge[0] != edge[1]}
        )

    def _are_near_copies(self, left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = _mix_hash_bits(hashes[:-1]) + word_hashes[offset:]
        sorted_hashes = np.sort(hashes)
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    @property
    def _minima(self) -> int:
        return self.bands * self.band_length

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Two odd multipliers per min-hash: one to permute the shingle hashes and one to compute the band key."""
        random_values = np.array(
            [xxh3_64_intdigest(b"%d" % n, self.seed) for n in range(2 * self._minima)],
            np.uint64,
        )
        return random_values[::2].astype(np.uint32) | 1, random_values[1::2] | 1


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ product >> 32
