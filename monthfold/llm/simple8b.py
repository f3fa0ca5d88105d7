"""Word-aligned packing of unsigned integers into 64-bit words.

The top four bits of a word select how many values it holds and how wide each
is; a value too wide for any selector is an escape, and its word says where it
stands in a list of whole values.  Values are packed in blocks of ``BLOCK``,
and an offset per block tells where its words start, so blocks can be decoded
apart and all at once with array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024

#: Values per word and bits per value, for the selectors 1 to 14.
LAYOUTS = (
    (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7),
    (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
)
ESCAPE = 15

_COUNTS = np.array([0, *(n for n, _ in LAYOUTS), 1])
_MOST = LAYOUTS[0][0]


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, where each block's words start (and the last end), and escaped values."""
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(1, np.uint32), np.zeros(0, np.uint64)
    # Zeros after each block let its last word be read past the end.
    table = np.zeros((blocks, BLOCK + _MOST), dtype=np.uint64)
    padded = np.zeros(blocks * BLOCK, dtype=np.uint64)
    padded[: len(values)] = values
    table[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = len(values) - (blocks - 1) * BLOCK

    selectors = np.full((blocks, BLOCK), ESCAPE, dtype=np.uint8)
    widest = int(values.max())
    for selector in range(len(LAYOUTS), 0, -1):
        count, bits = LAYOUTS[selector - 1]
        if widest >> bits == 0:
            selectors[:] = selector
            continue
        wide = np.zeros((blocks, BLOCK + _MOST + 1), dtype=np.int32)
        np.cumsum(table >> np.uint64(bits) != 0, axis=1, out=wide[:, 1:])
        selectors[wide[:, count : count + BLOCK] == wide[:, :BLOCK]] = selector

    # Every block takes its next word at the same time.
    rows, at, taken = np.arange(blocks), np.zeros(blocks, dtype=np.int64), []
    while len(rows):
        chosen = selectors[rows, at]
        taken.append((rows, at, chosen))
        at = at + _COUNTS[chosen]
        more = at < sizes[rows]
        rows, at = rows[more], at[more]
    lengths = np.zeros(blocks, dtype=np.int64)
    for rows, _, _ in taken:
        lengths[rows] += 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    place = np.concatenate([offsets[rows] + step for step, (rows, _, _) in enumerate(taken)])
    rows, at, chosen = (np.concatenate([x[i] for x in taken]) for i in range(3))

    words = np.zeros(offsets[-1], dtype=np.uint64)
    for selector, (count, bits) in enumerate(LAYOUTS, 1):
        mine = np.flatnonzero(chosen == selector)
        word = np.full(len(mine), selector << 60, dtype=np.uint64)
        for k in range(count if len(mine) else 0):
            word |= table[rows[mine], at[mine] + k] << np.uint64(k * bits)
        words[place[mine]] = word
    mine = np.flatnonzero(chosen == ESCAPE)
    mine = mine[np.argsort(place[mine])]
    words[place[mine]] = np.arange(len(mine), dtype=np.uint64) | np.uint64(ESCAPE << 60)
    return words, offsets.astype(np.uint32), table[rows[mine], at[mine]]


def unpack(words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` values of consecutive blocks whose words start at ``offsets``."""
    out = np.zeros(length + _MOST, dtype=np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(_COUNTS[selectors])])
    offsets = offsets.astype(np.int64)
    block = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = before[:-1] - before[offsets[block]] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, length)
    for selector, (count, bits) in enumerate(LAYOUTS, 1):
        mine = np.flatnonzero(selectors == selector)
        for k in range(count if len(mine) else 0):
            inside = place[mine] + k < end[mine]
            value = words[mine] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
            out[place[mine][inside] + k] = value[inside]
    mine = np.flatnonzero(selectors == ESCAPE)
    out[place[mine]] = escaped[(words[mine] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out[:length]
