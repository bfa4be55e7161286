"""Tokenise texts into words that each use a single Unicode script."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crosstally.llm.support.arrays import sizes_to_bounds, row_sums, run_bounds

# The first and last code points of the main Unicode blocks of each script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Ids 0 and 1 are reserved for separators and unlisted scripts. The rest follow the order above.
_SEPARATOR, _OTHER = 0, 1
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2


@dataclass(frozen=True)
class ScriptWords:
    """Words as a ragged array of lowercase code points. ``bounds`` delimits each text's words."""

    points: np.ndarray
    point_bounds: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of code points in each word."""
        return np.diff(self.point_bounds)


class Alphabet:
    """Lookup tables for the script and lowercase form of every code point."""

    def __init__(self) -> None:
        self._lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._is_letter = np.strings.isalpha(self._lower.view("U1"))
        for code_point in np.flatnonzero(np.strings.isupper(self._lower.view("U1"))):
            self._lower[code_point] = ord(chr(code_point).lower()[0])
        self._script = np.where(self._is_letter, _OTHER, _SEPARATOR).astype(np.uint8)
        for script, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER + 1):
            code_points = (p for first, last in blocks for p in range(first, last + 1))
            self._script[
                [p for p in code_points if unicodedata.category(chr(p))[0] in "LM"]
            ] = script

    def split(self, texts: pa.Array) -> ScriptWords:
        """Find single-script runs of letters and marks. ``starts`` are offsets within each text."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        decoded = [text.decode(errors="replace") + " " for text in encoded]
        offsets = sizes_to_bounds([len(text) for text in decoded])
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        scripts = self._script[code_points]
        runs = run_bounds(scripts)
        is_word = row_sums(self._is_letter[code_points], runs) > 0
        sizes = np.diff(runs)
        starts = runs[:-1][is_word]
        bounds = np.searchsorted(starts, offsets)
        return ScriptWords(
            self._lower[code_points[np.repeat(is_word, sizes)]],
            sizes_to_bounds(sizes[is_word]),
            scripts[starts],
            starts - np.repeat(offsets[:-1], np.diff(bounds)),
            bounds,
        )
