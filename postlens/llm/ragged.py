"""Variable-length lists stored as a flat NumPy array of values and an array of offsets."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class RaggedArray:
    """List ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the lists cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(
        cls, lists: Sequence[Sequence[int]], dtype: np.dtype | type
    ) -> RaggedArray:
        offsets = lengths_to_offsets(list(map(len, lists)))
        return cls(
            np.fromiter(itertools.chain.from_iterable(lists), dtype, offsets[-1]),
            offsets,
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Return a zero-copy byte view of an Arrow string or binary array that has no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def joined(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def part(self, span: slice) -> RaggedArray:
        """Return the lists from ``span.start`` to ``span.stop`` (exclusive)."""
        offsets = self.offsets[span.start : span.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def filter(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(
            self.values[np.repeat(mask, self.lengths)],
            lengths_to_offsets(self.lengths[mask]),
        )

    def ended_by(self, terminator: int) -> RaggedArray:
        """Return a copy with ``terminator`` appended to each list."""
        values = np.insert(self.values, self.offsets[1:], terminator)
        return RaggedArray(values, self.offsets + np.arange(len(self.offsets)))

    def owners(self) -> np.ndarray:
        """Return the index of the list that contains each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        sums = np.zeros(len(self), np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def expand(self, indices: RaggedArray) -> RaggedArray:
        """Replace each index in ``indices`` with the values of the corresponding list."""
        lengths = self.lengths[indices.values]
        values = self.values[concat_ranges(self.offsets[indices.values], lengths)]
        return RaggedArray(values, lengths_to_offsets(lengths)[indices.offsets])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
