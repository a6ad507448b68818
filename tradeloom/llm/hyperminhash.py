"""HyperMinHash sketches (Yu and Weber), vectorized over many sets of hashes.

The leading bits of a hash select its bucket. For the minimum hash in each bucket, a sketch stores
only the leading-zero count and the next few bits: a 16-bit register instead of a 64-bit minimum.
"""

import math

import numpy as np

from tradeloom.llm import arrays

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS
REGISTER_DTYPE = "<u2"

# Number of non-bucket hash bits used: the most that a double can represent exactly.
_VALUE_BITS = 53


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per segment of hashes. Empty buckets have register value 0."""
    buckets = (hashes >> (64 - BUCKET_BITS)) & (BUCKETS - 1)
    values = (hashes & ((1 << _VALUE_BITS) - 1)) | 1
    min_hashes = np.full((len(offsets) - 1) * BUCKETS, 1 << _VALUE_BITS)
    np.minimum.at(min_hashes, arrays.segment_ids(offsets) * BUCKETS + buckets, values)
    fraction, bit_length = np.frexp(min_hashes)
    first_set_bit = _VALUE_BITS - bit_length + 1
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        (first_set_bit << MANTISSA_BITS | mantissa)
        .astype(REGISTER_DTYPE)
        .reshape(-1, BUCKETS)
    )


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate is at most `miss_rate`."""
    widths = range(1, BUCKETS + 1)
    valid_widths = [
        w for w in widths if (1 - similarity**w) ** (BUCKETS // w) <= miss_rate
    ]
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute an LSH key for each band of `width` registers in each sketch."""
    num_bands = BUCKETS // width
    banded = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), width, num_bands
    )
    return arrays.hash_tuples([np.arange(num_bands), *banded.swapaxes(0, 1)])


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of paired sketches, correcting for expected collisions."""
    num_matches = ((left == right) & (left != 0)).sum(axis=1)
    num_occupied = ((left | right) != 0).sum(axis=1)
    corrected = num_matches - expected_collisions(left_sizes, right_sizes)
    return np.maximum(corrected, 0) / np.maximum(num_occupied, 1)


def standard_error(similarity: float) -> float:
    """Return a bound on the standard error of the Jaccard estimate at the given similarity."""
    return math.sqrt(max(similarity * (1 - similarity), 1 / BUCKETS) / BUCKETS)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    Two minima collide if they have the same leading-zero count and the same mantissa, which is
    almost uniformly distributed.
    """
    edges = 0.5 ** np.arange(_VALUE_BITS + 1)

    def leading_zero_probs(sizes: np.ndarray) -> np.ndarray:
        return np.diff(np.exp(np.outer(sizes, np.log1p(-edges / BUCKETS))))

    same_zeros_prob = (
        leading_zero_probs(left_sizes) * leading_zero_probs(right_sizes)
    ).sum(axis=1)
    return BUCKETS * same_zeros_prob / (1 << MANTISSA_BITS)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed random probe sequence.

    Otherwise, small sets would match on bands just because both leave them empty.
    """
    bucket_ids = np.arange(BUCKETS)
    probe_order = np.argsort(
        arrays.hash_tuples([bucket_ids[:, None], bucket_ids]), axis=0
    )
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for probe in probe_order:
        if not len(rows):
            break
        densified[rows, buckets] = fill_values = registers[rows, probe[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified
