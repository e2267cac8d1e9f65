"""Flat NumPy representations of text batches, and span hashing. Runs on the executors."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier, so that it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
# Some long strings collide in every polynomial hash modulo 2**64, so longer words use xxHash.
_LONG_WORD_THRESHOLD = 64


class TextBatch(NamedTuple):
    """Texts concatenated into one array, each followed by a newline so no word spans two texts."""

    units: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.offsets) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map ascending positions in ``units`` to text indices and offsets within those texts."""
        text_ids = offsets_to_group_ids(np.searchsorted(positions, self.offsets))
        return text_ids, positions - self.offsets[text_ids]


def as_bytes(column: pa.Array) -> TextBatch:
    """Convert binary values to a batch of bytes."""
    values = column.to_pylist()
    units = np.frombuffer(b"\n".join([*values, b""]), np.uint8)
    return TextBatch(units, lengths_to_offsets([len(value) + 1 for value in values]))


def as_code_points(column: pa.Array) -> TextBatch:
    """Decode UTF-8 values to a batch of code points, replacing invalid sequences with U+FFFD."""
    values = [value.decode(errors="replace") for value in column.to_pylist()]
    units = np.frombuffer("\n".join([*values, ""]).encode("utf-32-le"), "<u4")
    return TextBatch(units, lengths_to_offsets([len(value) + 1 for value in values]))


def map_characters(
    code_points: np.ndarray, *functions: Callable[[str], int]
) -> list[np.ndarray]:
    """Apply functions to all code points, calling each once per distinct character."""
    code_points = code_points.astype(np.intp)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    results = []
    for function in functions:
        values = [int(function(chr(code_point))) for code_point in distinct_code_points]
        lookup = np.zeros(distinct_code_points[-1] + 1, np.min_scalar_type(max(values)))
        lookup[distinct_code_points] = values
        results.append(lookup[code_points])
    return results


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from its predecessor."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Compute prefix sums modulo 2**64, with a leading zero."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=sums[1:])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to each integer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class SpanHasher:
    """Compute the 64-bit polynomial hash of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.multiply.accumulate(
            np.full(len(values) + 1, _HASH_BASE, np.uint64)
        )
        self._sums = prefix_sums((values + np.uint64(1)) * self._powers[:-1])
        self._unscale = np.uint64(pow(_HASH_BASE, -len(values), 2**64))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash the half-open spans. Equal content produces equal hashes regardless of position."""
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return mix64(shifted * self._unscale)

    def rolling(self, width: int) -> np.ndarray:
        """Hash every span of ``width`` values."""
        return self.between(slice(None, -width), slice(width, None))


class WordBatch(NamedTuple):
    """Word spans and hashes for a batch, with offsets that group the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_on_whitespace(texts: TextBatch) -> WordBatch:
    """Split bytes on ASCII whitespace. Hashes are case-insensitive for ASCII letters."""
    units = texts.units
    starts, ends = find_true_runs((units != 0x20) & ((units < 0x09) | (units > 0x0D)))
    lowercased = np.frombuffer(units.tobytes().lower(), np.uint8)
    hashes = SpanHasher(lowercased).between(starts, ends)
    for word_idx in np.flatnonzero(ends - starts > _LONG_WORD_THRESHOLD):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            lowercased[starts[word_idx] : ends[word_idx]]
        )
    return WordBatch(starts, ends, hashes, np.searchsorted(starts, texts.offsets))


def split_alphanumeric(texts: TextBatch) -> tuple[WordBatch, SpanHasher]:
    """Split code points into alphanumeric words. Also return a case-insensitive span hasher."""
    is_alnum, lowercased = map_characters(texts.units, str.isalnum, lower_case)
    starts, ends = find_true_runs(is_alnum)
    hasher = SpanHasher(lowercased)
    offsets = np.searchsorted(starts, texts.offsets)
    return WordBatch(starts, ends, hasher.between(starts, ends), offsets), hasher


def lower_case(character: str) -> int:
    """Return only the first code point of the lowercased character, to preserve positions."""
    return ord(character.lower()[0])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Group flat values into an Arrow list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def join_bytes(values: pa.Array, separator: bytes = b"") -> bytes:
    """Concatenate all binary values with the given separator."""
    return pc.binary_join(to_list_array(np.array([0, len(values)]), values), separator)[
        0
    ].as_py()
