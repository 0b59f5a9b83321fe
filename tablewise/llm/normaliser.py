"""The normaliser of a SentencePiece model: its character map and its rules for spaces.

The map is stored as a double-array trie over UTF-8 bytes, whose leaves point to replacements.
Read as a transducer, it takes the longest source string that begins at a place, writes its
replacement and goes on behind it; a character that begins no source string passes unchanged.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

SPACE = "▁"
# Rewritten words that a worker remembers, and the longest that is worth it.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 150_000, 60
# Parts of a trie unit: the byte that leads to it, with the flag that marks a leaf's value.
_LABEL, _VALUE = 0x800000FF, 0x7FFFFFFF


def _offset(unit):
    return (unit >> 10) << ((unit & 512) >> 6)


def _has_space(units: np.ndarray) -> bool:
    """Whether a source string of the trie holds a space."""
    letters = np.arange(1, 256)
    nodes = _offset(units[:1])
    while len(nodes):
        places = nodes[:, None] ^ letters
        inside = places < len(units)
        reached = inside & ((units[np.where(inside, places, 0)] & _LABEL) == letters)
        if reached[:, ord(" ") - 1].any():
            return True
        places = places[reached]
        nodes = np.unique(places ^ _offset(units[places]))
    return False


class Normaliser:
    """Turns a text into the marked string that a model's pieces are matched with."""

    def __init__(self, rules, prefix: str):
        stored = rules.precompiled_charsmap
        self.prefix, self.trim = prefix, rules.remove_extra_whitespaces
        self.rewrites = bool(stored)
        if self.rewrites:
            size = int.from_bytes(stored[:4], "little")
            units = np.frombuffer(stored[4 : 4 + size], "<u4").astype(np.int64)
            self.units, self.replacements = units.tolist(), stored[4 + size :]
            self.by_word = not _has_space(units)
            self.remembered = lru_cache(REMEMBERED_WORDS)(self.rewrite)

    def rewrite(self, text: str) -> str:
        """``text`` after the character map."""
        units, data, out, at = self.units, text.encode(), [], 0
        root, known = _offset(units[0]), len(units)
        while at < len(data):
            node, replacement, end = root, None, at + 1
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
            for i in range(at, len(data)):
                node ^= data[i]
                if node >= known or units[node] & _LABEL != data[i]:
                    break
                leaf, node = units[node] >> 8 & 1, node ^ _offset(units[node])
                if leaf:
                    replacement, end = units[node] & _VALUE, i + 1
            if replacement is None:
                out.append(data[at:end])
            else:
                out.append(self.replacements[replacement : self.replacements.index(b"\0", replacement)])
            at = end
        return b"".join(out).decode()

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self.rewrites:
            words = text.split(" ") if self.by_word else [text]
            text = " ".join([self.remembered(w) if len(w) <= REMEMBERED_LENGTH else self.rewrite(w) for w in words])
        if not self.trim:
            return self.prefix + text.replace(" ", SPACE)
        text = re.sub("  +", " ", text).lstrip(" ")
        return (self.prefix + text.replace(" ", SPACE)).rstrip(SPACE) if text else ""
