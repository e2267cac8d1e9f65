"""Extract token windows with numbers, units and names as typed slots. Runs on the executors.

"Ann walks 3 km" and "Mary Lou walks twelve miles" both normalize to NAME walks NUMBER UNIT. Names
are detected by capitalization, so a copy with different casing has a different template. Each text
is therefore tokenized into several views: view 0 treats names as slots, and view 1 treats them as
ordinary words. View 2 has no slots and matches verbatim copies. Words, and operators between two
numbers, are *literals*.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeworks.llm.arrays import (
    SpanHasher,
    TextBatch,
    as_code_points,
    changes,
    split_alphanumeric,
    to_list_array,
    lower_case,
    map_characters,
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)

WINDOW_SCHEMA = (
    "window long, view int, position int, width int, n_tokens int, n_literals int, start int, "
    "end int, slots array<long>"
)
VERBATIM_VIEW = 2

# English number words.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen"""
# Measurement and currency units, also matched with a plural "s". They are slots only after a number.
_UNIT_WORDS = """mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot
    feet ft yard mile mph mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon
    cup second sec minute min hour hr day week month year cent dollar euro yen rupee percent degree
    watt volt joule byte kb mb gb"""
# Common sentence-initial words, which are not treated as names when capitalized.
_SENTENCE_STARTERS = """a an the this that these those if when what which who why how where in on at for of to
    by with from after before and but or so then there it is are was were do does each every find"""
# Arithmetic and comparison operators.
_OPERATORS = "+-−*×/÷^=<>"

_WORD, _NUMBER, _UNIT, _NAME, _OPENER = range(5)
_OTHER, _LETTER, _DIGIT, _OPERATOR = range(4)


class _Tokens(NamedTuple):
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    values: np.ndarray
    kinds: np.ndarray


def item_windows(column: pa.Array, width: int) -> tuple[np.ndarray, list]:
    """Extract all sliding windows of ``width`` tokens. A shorter text forms a single window."""

    def select_windows(
        _: SpanHasher, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_tokens = np.diff(offsets)
        n_windows = np.maximum(n_tokens - width + 1, n_tokens > 0)
        return concat_ranges(offsets[:-1], n_windows), np.repeat(
            np.minimum(n_tokens, width), n_windows
        )

    return _extract_windows(column, select_windows)


def extract_filtered_windows(
    column: pa.Array,
    widths: Iterable[int],
    may_match: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, list]:
    """Extract windows of the given widths whose hashes pass the ``may_match`` prefilter."""

    def select_windows(
        hasher: SpanHasher, _: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = {
            width: np.flatnonzero(may_match(hasher.rolling(width))) for width in widths
        }
        return np.concatenate([*matches.values()]), np.repeat(
            [*matches], [*map(len, matches.values())]
        )

    return _extract_windows(column, select_windows)


def _extract_windows(
    column: pa.Array, select_windows: Callable
) -> tuple[np.ndarray, list]:
    """Return source row indices and ``WINDOW_SCHEMA`` columns for the selected windows in all views.

    ``slots`` has one element per token: the hash of a slot's value, or null for a literal.
    """
    texts, view_results = as_code_points(column), []
    for view, tokens in enumerate(_build_token_views(texts)):
        offsets = np.searchsorted(tokens.owners, np.arange(len(column) + 1))
        is_literal = tokens.kinds == _WORD
        hasher = SpanHasher(np.where(is_literal, tokens.values, tokens.kinds))
        window_starts, widths = select_windows(hasher, offsets)
        in_bounds = window_starts + widths <= offsets[tokens.owners[window_starts] + 1]
        window_starts = window_starts[in_bounds]
        widths = widths[in_bounds]
        row_indices = tokens.owners[window_starts]
        token_indices = concat_ranges(window_starts, widths)
        view_results.append(
            [
                row_indices,
                hasher.between(window_starts, window_starts + widths).view(np.int64),
                np.full(len(row_indices), view),
                window_starts - offsets[row_indices],
                widths,
                np.diff(offsets)[row_indices],
                np.diff(lengths_to_offsets(is_literal)[offsets])[row_indices],
                tokens.starts[window_starts] - texts.offsets[row_indices],
                tokens.ends[window_starts + widths - 1] - texts.offsets[row_indices],
                widths,
                tokens.values[token_indices].view(np.int64),
                is_literal[token_indices],
            ]
        )
    row_indices, *columns, widths, token_hashes, is_literal = map(
        np.concatenate, zip(*view_results)
    )
    return row_indices, [
        *columns,
        to_list_array(
            lengths_to_offsets(widths), pa.array(token_hashes, mask=is_literal)
        ),
    ]


def _build_token_views(texts: TextBatch) -> list[_Tokens]:
    classes, is_upper, lowercased = map_characters(
        texts.units, _classify_character, str.isupper, lower_case
    )
    digit_positions = np.flatnonzero(classes == _DIGIT)
    between_digits = digit_positions[:-1][np.diff(digit_positions) == 2] + 1
    classes[between_digits[np.isin(texts.units[between_digits], list(b".,"))]] = _DIGIT
    bounds = np.flatnonzero(changes(classes))
    is_token = classes[bounds[:-1]] != _OTHER
    starts, ends = bounds[:-1][is_token], bounds[1:][is_token]
    row_indices = offsets_to_group_ids(np.searchsorted(starts, texts.offsets))
    is_digits = classes[starts] == _DIGIT
    is_same_row = ~changes(row_indices)
    has_operands = (
        np.roll(is_digits, 1) & is_same_row & np.roll(is_digits & is_same_row, -1)
    )
    is_valid = (classes[starts] != _OPERATOR) | has_operands
    starts, ends, row_indices = starts[is_valid], ends[is_valid], row_indices[is_valid]
    token_hashes = SpanHasher(lowercased).between(starts, ends)

    word_kinds = _lookup_word_kinds(token_hashes)
    is_number = (classes[starts] == _DIGIT) | (word_kinds == _NUMBER)
    is_adjacent = ~changes(row_indices) & (starts - np.roll(ends, 1) <= 1)
    is_unit = (word_kinds == _UNIT) & np.roll(is_number, 1) & ~changes(row_indices)
    kinds = np.select([is_number, is_unit], [_NUMBER, _UNIT], _WORD).astype(np.uint8)
    is_name = (kinds == _WORD) & (is_upper[starts] == 1) & (word_kinds != _OPENER)
    slot_views = [
        _merge_adjacent_slots(
            _Tokens(row_indices, starts, ends, token_hashes, view_kinds), is_adjacent
        )
        for view_kinds in (np.where(is_name, _NAME, kinds), kinds)
    ]
    return [
        *slot_views,
        _Tokens(row_indices, starts, ends, token_hashes, np.full_like(kinds, _WORD)),
    ]


def _classify_character(character: str) -> int:
    if character in _OPERATORS:
        return _OPERATOR
    return (
        _DIGIT if character.isnumeric() else _LETTER if character.isalpha() else _OTHER
    )


def _lookup_word_kinds(token_hashes: np.ndarray) -> np.ndarray:
    """Look up each token hash in the word lists and return its kind, defaulting to ``_WORD``."""
    units = " ".join(f"{unit} {unit}s" for unit in _UNIT_WORDS.split())
    words, _ = split_alphanumeric(
        as_code_points(
            pa.array([_NUMBER_WORDS, units, _SENTENCE_STARTERS], pa.binary())
        )
    )
    kinds = np.repeat([_NUMBER, _UNIT, _OPENER, _WORD], [*np.diff(words.offsets), 1])
    indices = pc.index_in(token_hashes, pa.array(words.hashes))
    return kinds[indices.fill_null(-1).to_numpy()]


def _merge_adjacent_slots(tokens: _Tokens, is_adjacent: np.ndarray) -> _Tokens:
    """Merge adjacent slots of the same kind ("Mary Lou", "twenty-five"), keeping the first value."""
    is_run_start = (tokens.kinds == _WORD) | changes(tokens.kinds) | ~is_adjacent
    merged = _Tokens(*(values[is_run_start] for values in tokens))
    return merged._replace(ends=tokens.ends[np.roll(is_run_start, -1)])
