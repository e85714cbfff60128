"""Where byte-level vocabularies split a text before they merge its bytes."""

from __future__ import annotations

import numpy as np
import regex
import tiktoken

from tallyloom.llm.token_counts import PATTERN


def letters_and_digits_unknown_to(pattern: str = PATTERN) -> str:
    """Characters that ``regex`` calls letters or digits and the tokenizer
    libraries, built for an older Unicode version, do not.

    Found by trying: a vocabulary that joins ``a`` and ``1`` with any byte shows
    which characters share a piece with them.
    """
    ranks = {bytes([i]): i for i in range(256)}
    for lead in b"a1":
        for byte in range(0x80, 0x100):
            ranks[bytes([lead, byte])] = len(ranks)
    probe = tiktoken.Encoding("probe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    unknown = []
    for lead, kind in (("a", r"\p{L}"), ("1", r"\p{N}")):
        known = regex.findall(kind, every)
        ids = np.array(probe.encode_ordinary("".join(f"\n{lead}{c}" for c in known)))
        apart = ids[np.flatnonzero(ids == ord("\n")) + 1] == ord(lead)
        unknown += [c for c, alone in zip(known, apart) if alone]
    return "".join(sorted(unknown))


def character_class(characters: str) -> str:
    """The inside of a ``regex`` set with these sorted characters."""
    codes = np.array([ord(c) for c in characters])
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


class Splitter:
    """Cuts texts into the pieces that are encoded one by one.

    ``unknown`` comes from ``letters_and_digits_unknown_to``. Texts that hold
    such a character are split by a slower pattern that counts them as symbols.
    """

    def __init__(self, unknown: str):
        self.unknown = frozenset(unknown)
        self.usual = self.careful = regex.compile(PATTERN)
        if unknown:
            less = character_class(unknown)
            pattern = PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]{less}]")
            for kind in (r"\p{L}", r"\p{N}"):
                pattern = pattern.replace(f" ?{kind}+", f" ?[{kind}--[{less}]]+")
            self.careful = regex.compile("(?V1)" + pattern)

    def __call__(self, text: str) -> list[str]:
        plain = text.isascii() or self.unknown.isdisjoint(text)
        return (self.usual if plain else self.careful).findall(text)
