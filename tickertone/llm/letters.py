"""Normalise text to space-separated words, represented as an array of code points."""

from __future__ import annotations

import sys

import numpy as np

SPACE = ord(" ")


def letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps Unicode letters and maps the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(
        np.strings.isalpha(code_points.view("<U1")), code_points, np.uint32(SPACE)
    )


def normalise_words(text: str, table: np.ndarray) -> np.ndarray:
    """Map ``text`` through ``table``, leaving one space before, between and after its words."""
    code_points = table.take(np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"))
    is_letter = code_points != SPACE
    return code_points[is_letter | np.concatenate([[True], is_letter[:-1]])]
