"""Cutting texts into the pieces that byte-pair encoding works on."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import cache

import regex

# A space between two words, where no other white space stands beside it.  No piece
# of the patterns used here reaches beyond one, so the parts on either side can be encoded
# alone, and the few that are common need to be encoded once only.
_WORD_GAP = re.compile(r" (?<!  )(?=\S)")


def parts_between_gaps(text: str) -> list[str]:
    """``text`` cut at its word gaps; all parts but the first have lost their leading space."""
    return _WORD_GAP.split(text)


@cache
def _newer_characters() -> regex.Pattern:
    """Letters and numbers that ``regex`` knows, but the tokenizer libraries don't yet.

    The libraries' tables agree with those of ``unicodedata``, where these are unassigned.
    """
    known = regex.compile(r"[\p{L}\p{N}]+")
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    newer = [ord(c) for run in known.findall(every) for c in run if unicodedata.category(c) == "Cn"]
    return regex.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in _runs(newer)) + "]" if newer else r"(?!)")


def _runs(points: list[int]) -> list[tuple[int, int]]:
    """First and last of each run of successive numbers."""
    runs: list[tuple[int, int]] = []
    for c in points:
        if runs and runs[-1][1] == c - 1:
            runs[-1] = (runs[-1][0], c)
        else:
            runs.append((c, c))
    return runs


def piece_finder(pattern: str) -> Callable[[str], list[str]]:
    """All pieces of a text that match ``pattern``, as the tokenizer libraries find them."""
    compiled, newer = regex.compile(pattern), _newer_characters()

    def pieces(text: str) -> list[str]:
        if text.isascii() or not newer.search(text):
            return compiled.findall(text)
        unassigned = newer.sub("͸", text)
        return [text[m.start() : m.end()] for m in compiled.finditer(unassigned)]

    return pieces
