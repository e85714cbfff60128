"""Plain versions of the text operators, for comparison on small rows."""

from __future__ import annotations

import re


def repeated_words(words: list[bytes], size: int) -> tuple[int, int]:
    """Words in windows of ``size`` that occur twice, and the longest repeat."""
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - size + 1):
        places.setdefault(tuple(words[i : i + size]), []).append(i)
    covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(size)}
    longest = 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            n = 0
            while j + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            longest = max(longest, n)
    return len(covered), longest if longest >= size else 0


def without_repeats(docs: dict[int, bytes], window: int) -> dict[int, tuple[bytes, int]]:
    """Each text without strings of ``window`` bytes that start earlier, and its gaps."""
    seen, out = set(), {}
    for key in sorted(docs):
        text, gone = docs[key], bytearray(len(docs[key]))
        for s in range(len(text) - window + 1):
            if text[s : s + window] in seen:
                gone[s : s + window] = b"\1" * window
            seen.add(text[s : s + window])
        gaps = len(re.findall(b"\1+", bytes(gone)))
        out[key] = bytes(b for b, g in zip(text, gone) if not g), gaps
    return out


def near_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest id reachable over fingerprints within ``radius`` bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


