"""Simple-8b: several small integers in one 64-bit word.

The top 4 bits of a word select how the other 60 are shared out: from 60
numbers of one bit to one number of 60 bits. A number that needs more than 60
bits goes to a list of exceptions, and an escape word holds its place there.
Numbers come in blocks of 128; the offset of each block's first word is kept,
and all blocks are packed and unpacked side by side with numpy.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: Numbers in a word and bits of each, by selector; the last is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], np.int64)
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60], np.uint64)
ESCAPE = 14
MASKS = (np.uint64(1) << WIDTHS) - np.uint64(1)


def _selectors(widths: np.ndarray) -> np.ndarray:
    """For every place of every block, the selector that packs most numbers from there on."""
    best = np.full((len(widths), BLOCK), ESCAPE, np.int8)
    most, reach = widths, 1
    for selector in range(ESCAPE - 1, -1, -1):
        count = int(COUNTS[selector])
        while reach * 2 <= count:
            most, reach = np.maximum(most[:, :-reach], most[:, reach:]), reach * 2
        far = np.maximum(most[:, :BLOCK], most[:, count - reach:count - reach + BLOCK])
        best[far <= int(WIDTHS[selector])] = selector
    return best


def _bits(numbers: np.ndarray) -> np.ndarray:
    """Bits that each number needs."""
    if len(numbers) and int(numbers.max()) < len(SMALL_BITS):
        return SMALL_BITS[numbers]
    return np.frexp(numbers.astype(np.float64))[1].astype(np.int8)


SMALL_BITS = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.int8)


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, offset of each block's first word and the end, exceptions) of unsigned ``numbers``."""
    n = len(numbers)
    blocks = -(-n // BLOCK)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint64)
    widths = np.zeros(blocks * BLOCK, np.int8)
    widths[:n] = _bits(numbers)
    best = _selectors(np.pad(widths.reshape(blocks, BLOCK), ((0, 0), (0, int(COUNTS[0])))))
    lengths = np.full(blocks, BLOCK)
    lengths[-1] = n - BLOCK * (blocks - 1)
    rows, at, steps = np.arange(blocks), np.zeros(blocks, np.int64), []
    while len(rows):
        chosen = best[rows, at]
        steps.append((rows, at, chosen))
        at = at + COUNTS[chosen]
        more = at < lengths[rows]
        rows, at = rows[more], at[more]
    rows, at, chosen = (np.concatenate(x) for x in zip(*steps))
    begins = rows * BLOCK + at
    order = np.argsort(begins)
    begins, chosen = begins[order], chosen[order].astype(np.int64)
    offsets = np.append(np.searchsorted(begins, np.arange(blocks) * BLOCK), len(begins))
    held = np.diff(np.append(begins, n))
    numbers = numbers.astype(np.uint64)
    escaped = begins[chosen == ESCAPE]
    exceptions = numbers[escaped]
    numbers[escaped] = np.arange(len(escaped))
    shifts = (np.arange(n) - np.repeat(begins, held)).astype(np.uint64) * np.repeat(WIDTHS[chosen], held)
    return np.bitwise_or.reduceat(numbers << shifts, begins) | (chosen.astype(np.uint64) << np.uint64(60)), offsets, exceptions


def unpack(words: np.ndarray, offsets: np.ndarray, exceptions: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers of ``pack``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    ends = np.cumsum(counts)
    inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
    values = np.repeat(words, counts)
    values = (values >> (inside.astype(np.uint64) * np.repeat(WIDTHS[selectors], counts))) & np.repeat(MASKS[selectors], counts)
    if len(exceptions):
        escaped = np.repeat(selectors == ESCAPE, counts)
        values[escaped] = exceptions[values[escaped].astype(np.int64)]
    first = np.append(0, ends)[offsets]  # what the last word of a block holds beyond its end is padding
    return values[np.arange(len(values)) - np.repeat(first[:-1], np.diff(first)) < BLOCK][:n]
