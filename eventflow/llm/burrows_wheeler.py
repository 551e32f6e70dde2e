"""Repeated strings of a minimum length, from the Burrows-Wheeler transform of some texts."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and the place of each; a symbol 0 ends a text and is less than all later ones.

    Suffixes are sorted by their first symbols; those that are still equal are
    sorted again by the places of the suffixes some symbols on, and so forth.
    """
    n, known = len(symbols), 7
    key = np.zeros(n, dtype=np.int64)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(known, dtype=np.int64)])
    for k in range(known):
        key = key << 9 | padded[k:k + n]
    # Whatever follows the end of a text must not tell its suffixes apart.
    ends = np.flatnonzero(symbols == 0)
    left = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
    near = np.flatnonzero(left < known)
    key[near] = key[near] >> 9 * (known - left[near]) << 9 * (known - left[near])
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.append(True, (key[1:] != key[:-1]) | (key[1:] & 511 == 0))
    start = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    place = np.empty(n, dtype=np.int64)
    place[order] = start
    bits, rows = max(n.bit_length(), 1), np.arange(n)
    while True:
        alone = first & np.append(first[1:], True)
        rows = rows[~alone]
        if not len(rows):
            return order, place
        some = order[rows]
        key, parts = place[some], 63 // bits
        for part in range(1, parts):
            key = key << bits | place[np.minimum(some + part * known, n - 1)]
        by = np.argsort(key, kind="stable")
        key = key[by]
        order[rows] = some[by]
        first = np.append(True, key[1:] != key[:-1])
        place[order[rows]] = np.maximum.accumulate(np.where(first, rows, 0))
        known *= parts


def repeated_starts(texts: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each text the places where a string of ``length`` bytes starts that also starts elsewhere in ``texts``.

    Intervals of the sorted suffixes that start with one string are extended by
    the byte before it, breadth first, so common prefixes of neighbours are
    found by increasing length. Whatever has none below ``length`` repeats.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.zeros(int(sizes.sum()) + len(texts), dtype=np.int16)
    for start, text in zip(starts, texts):
        symbols[start:start + len(text)] = text.astype(np.int16) + 1
    order, place = suffix_order(symbols)
    n, n_texts = len(symbols), len(texts)
    # The transform: the symbol before each suffix, where that leads, and the rows with the same symbol around it.
    before = np.where(np.isin(order, starts, kind="table"), 0, symbols[order - 1])
    leads = place[order - 1]
    by_symbol = np.argsort(before.astype(np.uint16), kind="stable")
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    extends = before > 0

    unknown = np.ones(n + 1, dtype=bool)  # whether the common prefix of a row with the row before it is not known yet
    unknown[[0, n]] = False
    unknown[:n_texts + 1] = False
    low = np.append(np.arange(n_texts), n_texts)  # suffixes of no byte, each on its own, and the rest
    high = np.append(np.arange(n_texts), n - 1)
    if n > n_texts:
        # Strings of one byte: the first steps from the interval of all suffixes.
        heads = symbols[order[n_texts:]]
        new = np.flatnonzero(np.append(True, heads[1:] != heads[:-1])) + n_texts
        low = np.concatenate([low[:n_texts], new])
        high = np.concatenate([high[:n_texts], np.append(new[1:], n) - 1])
        unknown[new] = False
    for _ in range(1, length):
        if not len(low):
            break
        count = high - low + 1
        rows = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        rows_high, rows_low = np.repeat(high, count), np.repeat(low, count)
        usable = extends[rows]
        low = np.sort(leads[rows[usable & (previous[rows] < rows_low)]])
        high = np.sort(leads[rows[usable & (following[rows] > rows_high)]])
        new = unknown[high + 1]
        low, high = low[new], high[new]
        unknown[high + 1] = False
    repeats = unknown[:-1] | unknown[1:]
    found = np.sort(order[repeats])
    cuts = np.searchsorted(found, starts[1:]) if n_texts else []
    return [part - start for part, start in zip(np.split(found, cuts), starts)]
