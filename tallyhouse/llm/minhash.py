"""Per-task steps of the Jaccard join: compute MinHash signatures, then prune and verify pairs."""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count

import numpy as np
import regex

from tallyhouse.llm.words import WORD_PATTERN

# MinHash values are truncated to 16 bits, so a band's four values form one 64-bit bucket key.
_VALUES_PER_BAND = 4
_BANDS_PER_STEP = 8
_MAX_CHUNK_CELLS = 1 << 18
_WORD_REGEX = regex.compile(WORD_PATTERN)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. Words are lowercased runs of letters and digits. A text of fewer than ``width``
    words is a single shingle. Pairs with a match probability below ``tolerance`` are pruned.
    """

    threshold: float = 0.8
    width: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1 and self.width > 0):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and width above 0"
            )

    @property
    def n_bands(self) -> int:
        """LSH band count that keeps the false negative rate at the threshold below tolerance."""
        min_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**_VALUES_PER_BAND)
        )
        return _BANDS_PER_STEP * math.ceil(min_bands / _BANDS_PER_STEP)

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum matching MinHash values for a pair to remain a candidate after each step.

        Under a uniform prior, m matches out of n values give the similarity a Beta(m + 1,
        n - m + 1) posterior. The probability that it meets the threshold equals P(X <= m) for
        X ~ Binomial(n + 1, threshold).
        """
        step = _BANDS_PER_STEP * _VALUES_PER_BAND
        min_matches = []
        for n_compared in range(step, self.n_bands * _VALUES_PER_BAND + 1, step):
            posteriors = accumulate(_binomial_pmf(n_compared + 1, self.threshold))
            min_matches.append(
                next(m for m, p in enumerate(posteriors) if p >= self.tolerance)
            )
        return min_matches


def _binomial_pmf(trials: int, probability: float) -> Iterator[float]:
    for k in range(trials + 1):
        log_coefficient = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        yield math.exp(
            log_coefficient
            + k * math.log(probability)
            + (trials - k) * math.log1p(-probability)
        )


def compute_signatures(
    texts: Iterable[str], config: SimilarityConfig
) -> Iterator[np.ndarray | None]:
    """Yield each full text's MinHash signature, one integer per band; None if it has no words."""
    n_values = config.n_bands * _VALUES_PER_BAND
    multipliers = (
        _splitmix64_finalize(np.arange(1, n_values + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    for text in texts:
        words = _WORD_REGEX.findall(text.lower())
        if not words:
            yield None
            continue
        word_hashes = np.fromiter(
            map(zlib.crc32, map(str.encode, words)), np.uint64, len(words)
        )
        width = min(config.width, len(words))
        hashes = np.ones(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes * np.uint64(0x100000001B3)
                + word_hashes[offset : offset + len(hashes)]
            )
        hashes = _splitmix64_finalize(hashes).astype(np.uint32) | 1
        chunk_minima = [
            (multipliers[:, None] * hashes[chunk]).min(axis=1)
            for chunk in _chunk_slices(len(hashes), n_values)
        ]
        yield (np.minimum.reduce(chunk_minima) >> 1).astype("<u2").view("<i8")


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Compare signatures incrementally, keeping pairs that meet ``min_matches`` at every step."""
    n_matches = np.zeros(len(pairs), np.int32)
    for step_bands, n_required in zip(
        np.split(signatures, len(min_matches), axis=1), min_matches
    ):
        values = np.ascontiguousarray(step_bands).view(np.uint16)
        for chunk in _chunk_slices(len(pairs), values.shape[1]):
            left, right = values.take(pairs[chunk].T, axis=0)
            n_matches[chunk] += np.count_nonzero(left == right, axis=1)
        pairs = pairs[n_matches >= n_required]
        n_matches = n_matches[n_matches >= n_required]
    return pairs


def exact_jaccard(texts: list[str], pairs: np.ndarray, width: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of each text pair from shingles rather than hashes."""
    if not len(pairs):
        return np.empty(0)
    shingle_to_id = defaultdict(count().__next__)
    shingle_sets = [np.empty(0, np.int64)] * len(texts)
    for row in np.flatnonzero(np.bincount(pairs.ravel())):
        words = _WORD_REGEX.findall(texts[row].lower())
        shingles = set(
            zip(*(words[offset:] for offset in range(min(width, len(words)))))
        )
        shingle_sets[row] = np.fromiter(
            map(shingle_to_id.__getitem__, shingles), np.int64, len(shingles)
        )

    # Encode each text as a bitset over the shingles that occur in at least two texts.
    is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
    bit_positions = np.cumsum(is_shared) - 1
    bitsets = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
    for row, shingle_ids in enumerate(shingle_sets):
        flags = np.zeros(64 * bitsets.shape[1], bool)
        flags[bit_positions[shingle_ids[is_shared[shingle_ids]]]] = True
        bitsets[row] = np.packbits(flags).view(np.uint64)

    n_common = np.zeros(len(pairs), np.int64)
    for chunk in _chunk_slices(len(pairs), bitsets.shape[1]):
        left, right = bitsets.take(pairs[chunk].T, axis=0)
        n_common[chunk] = np.bitwise_count(left & right).sum(axis=1)
    sizes = np.array([len(shingle_ids) for shingle_ids in shingle_sets])
    return n_common / (sizes[pairs].sum(axis=1) - n_common)


def _chunk_slices(n_rows: int, cells_per_row: int) -> list[slice]:
    """Return row slices small enough for temporary arrays to fit in the CPU cache."""
    chunk_size = max(_MAX_CHUNK_CELLS // cells_per_row, 1)
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which mixes every input bit into all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
