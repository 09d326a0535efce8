"""Code points of texts and their Unicode classes, as arrays."""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

from storefront.llm.text_arrays import Texts

LETTER, NUMBER, OTHER, SPACE = range(4)

#: Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_WHITE_SPACE] = SPACE
    return table


@functools.cache
def folded_letters() -> np.ndarray:
    """Every letter's lower-case code point; 0 for all other characters."""
    table = np.where(classes() == LETTER, np.arange(0x110000), 0).astype(np.uint32)
    for c in np.flatnonzero(table):
        small = chr(c).lower()
        if len(small) == 1:
            table[c] = ord(small)
    return table


def code_points(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code points, first code point of each document and the end, byte offset of each code point)."""
    at = np.flatnonzero((texts.data & 0xC0) != 0x80)
    points = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    return points, np.searchsorted(at, texts.offsets), at
