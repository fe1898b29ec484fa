"""Banded alignment of two sequences of hashes."""

import numpy as np

_BLOCK_SIZE = 2048


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most ``max_distance``."""
    for _ in range(2):
        min_length = min(len(left), len(right))
        prefix_length = int(
            np.argmax(np.append(left[:min_length] != right[:min_length], True))
        )
        left, right = left[prefix_length:][::-1], right[prefix_length:][::-1]
    length_diff = abs(len(left) - len(right))
    if length_diff > max_distance:
        return False
    # Try a narrow band first, since long near-duplicates usually align close to the diagonal.
    bands = sorted({min(length_diff + _BLOCK_SIZE, max_distance), max_distance})
    return any(
        banded_edit_distance(left.tolist(), right.tolist(), band) <= max_distance
        for band in bands
    )


def banded_edit_distance(
    rows: list[int],
    columns: list[int],
    max_distance: int,
    block_size: int = _BLOCK_SIZE,
) -> int:
    """Return the exact edit distance if it is at most ``max_distance``, otherwise an upper bound.

    Only diagonals reachable within ``max_distance`` are computed. Rows are processed in blocks, with the deltas
    between adjacent cells encoded as bit vectors (Myers, 1999), so memory is linear in the sequence lengths.
    """
    length_diff = len(columns) - len(rows)
    if abs(length_diff) > max_distance:
        return max(len(rows), len(columns))
    lower_band = (max_distance - length_diff) // 2
    upper_band = (max_distance + length_diff) // 2
    # Horizontal deltas of the last computed row: each cell's cost minus that of its left neighbour.
    deltas = [1] * len(columns)
    corner_cost = prev_start = 0
    for row_start in range(0, len(rows), block_size):
        symbols = rows[row_start : row_start + block_size]
        start = max(row_start - lower_band, 0)
        stop = min(row_start + len(symbols) + upper_band, len(columns))
        corner_cost += sum(deltas[prev_start:start]) + len(symbols)
        deltas[start:stop] = _compute_block_deltas(
            symbols, columns[start:stop], deltas[start:stop]
        )
        prev_start = start
    return corner_cost + sum(deltas[prev_start:])


def _compute_block_deltas(
    rows: list[int], columns: list[int], prev_deltas: list[int]
) -> list[int]:
    symbol_masks: dict[int, int] = {}
    for bit, symbol in enumerate(rows):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << bit
    last_bit = len(rows) - 1
    full_mask = (1 << len(rows)) - 1
    vert_pos, vert_neg = full_mask, 0
    deltas = []
    for symbol, prev_delta in zip(columns, prev_deltas):
        matches = symbol_masks.get(symbol, 0) | (prev_delta < 0)
        diag_zero = (
            ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        deltas.append((horiz_pos >> last_bit) - (horiz_neg >> last_bit))
        horiz_pos = horiz_pos << 1 | (prev_delta > 0)
        horiz_neg = horiz_neg << 1 | (prev_delta < 0)
        vert_pos = (horiz_neg | full_mask ^ (diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero
    return deltas
