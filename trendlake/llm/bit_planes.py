"""Exact inner products of integer vectors using lookup tables (Method of Four Russians).

A vector is the sum of its bit planes, each weighted by a power of two; in two's complement the most
significant plane has a negative weight. Each byte of a plane selects a subset of eight dimensions.
Precomputing the 256 subset sums for each group of eight anchor components therefore reduces an inner
product to lookups, shifts and additions.

Sums use the smallest integer dtype that fits, falling back to Python ints if int64 could overflow.
"""

import numpy as np
import pyarrow as pa

from trendlake.llm.arrays import lengths_to_offsets, get_bytes_and_lengths

GROUP_SIZE = 8

# Components of up to this many bits can be summed without int64 overflow, whatever the vector length.
_NARROW_PLANES = 32


def _smallest_int_type(bound: int) -> type:
    return next(
        (
            dtype
            for dtype in (np.int16, np.int32, np.int64)
            if bound <= np.iinfo(dtype).max
        ),
        object,
    )


def pack_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack an integer matrix into the fewest bit planes, as bytes indexed by (vector, plane, group)."""
    n_planes = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    planes = (((vectors >> plane) & 1).astype(np.uint8) for plane in range(n_planes))
    return np.stack(
        [np.packbits(bits, axis=1, bitorder="little") for bits in planes], axis=1
    )


def stack_planes(packed: pa.Array, n_groups: np.ndarray) -> np.ndarray:
    """Stack packed vectors into a (plane, group, vector) array, sign-extending planes and zero-padding groups."""
    data, sizes = get_bytes_and_lengths(packed)
    n_planes = sizes // n_groups
    plane = np.arange(n_planes.max())[:, None, None]
    group = np.arange(n_groups.max())[:, None]
    indices = (
        lengths_to_offsets(sizes)[:-1]
        + np.minimum(plane, n_planes - 1) * n_groups
        + group
    )
    return data.take(indices, mode="clip") * (group < n_groups)


def unpack_planes(planes: np.ndarray) -> np.ndarray:
    """Decode stacked planes into integer components indexed by (group, position in group, vector)."""
    bits = np.unpackbits(planes[:, :, None], axis=2, bitorder="little")
    components = -bits[-1].astype(np.int64 if len(planes) <= _NARROW_PLANES else object)
    for plane in bits[-2::-1]:
        components = 2 * components + plane
    return components


class SubsetSumTables:
    """Lookup tables of the anchors' subset sums, indexed by (group, byte value, anchor)."""

    def __init__(self, components: np.ndarray) -> None:
        n_groups, _, n_anchors = components.shape
        self._greatest_sum = int(np.abs(components).sum(axis=(0, 1)).max())
        self._tables = np.zeros(
            (n_groups, 1 << GROUP_SIZE, n_anchors),
            _smallest_int_type(self._greatest_sum),
        )
        for bit in range(GROUP_SIZE):
            self._tables[:, 1 << bit : 2 << bit] = (
                self._tables[:, : 1 << bit] + components[:, bit, None]
            )

    def scores(self, planes: np.ndarray) -> np.ndarray:
        """Return the exact inner products as a (candidate, anchor) matrix."""
        total = None
        for plane in planes[::-1]:
            sums = self._tables[0].take(plane[0], axis=0)
            for table, subset_masks in zip(self._tables[1:], plane[1:]):
                sums += table.take(subset_masks, axis=0)
            if total is None:
                total = -sums.astype(
                    _smallest_int_type(self._greatest_sum << len(planes))
                )
            else:
                total <<= 1
                total += sums
        return total
