"""Cut texts into phrases at rolling-hash triggers.

The trigger of a window of text is its gram with the smallest rolling hash,
the first one if several are smallest. Windows that follow each other mostly
share their trigger; such a run of windows is a phrase. As a trigger depends on
the window's own bytes only, equal windows always have equal triggers at equal
places, wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
GRAM_LEVEL = 4
PLACE_BITS = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def doubled(hashes: np.ndarray, level: int) -> np.ndarray:
    """Polynomial hashes of all grams of ``2**(level + 1)`` bytes, by their
    start, from those of ``2**level`` bytes."""
    width = 1 << level
    if len(hashes) <= width:
        return hashes[:0]
    return hashes[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + hashes[width:]


def gram_hashes(data: bytes) -> np.ndarray:
    """Rolling hashes of all grams of ``2**GRAM_LEVEL`` bytes."""
    grams = BYTE_CODES[np.frombuffer(data, np.uint8)]
    for level in range(GRAM_LEVEL):
        grams = doubled(grams, level)
    return grams


def wide_hashes(grams: np.ndarray, window: int) -> dict[int, np.ndarray]:
    """Hashes by level, as ``range_hashes`` needs them for ``window`` to twice as many bytes."""
    levels = {}
    for level in range(GRAM_LEVEL, (2 * window).bit_length()):
        if level >= window.bit_length() - 1:
            levels[level] = grams
        grams = doubled(grams, level)
    return levels


def range_hashes(levels: dict[int, np.ndarray], start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:start+length]``, from two overlapping grams."""
    out = np.empty(len(start), np.uint64)
    level = np.frexp(length.astype(float))[1] - 1
    for k in np.unique(level):
        at = np.flatnonzero(level == k)
        a, n = start[at], length[at]
        out[at] = mixed(mixed(levels[k][a]) + levels[k][a + n - (1 << int(k))] + n.astype(np.uint64))
    return out


def cut(grams: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and trigger of every phrase.

    ``grams`` are the hashes of all grams of texts laid end to end and
    ``ends[i]`` is the end of the text at position ``i``; no window crosses one.
    """
    span = window - (1 << GRAM_LEVEL) + 1
    size = len(grams) - span + 1
    if size < 1:
        return (np.zeros(0, np.int64),) * 3
    low, width = (mixed(grams) >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64), 1
    while width * 2 <= span:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    low = np.minimum(low[:size], low[span - width : span - width + size])
    trigger = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    trigger[np.arange(size) + window > ends[:size]] = -1
    first = np.flatnonzero(np.concatenate(([True], (trigger[1:] != trigger[:-1]) | (ends[1:size] != ends[: size - 1]))))
    count = np.diff(np.append(first, size))
    whole = trigger[first] >= 0
    return first[whole], count[whole], trigger[first[whole]]
