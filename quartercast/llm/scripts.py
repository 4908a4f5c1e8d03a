"""Detect scripts by Unicode range and tokenize text into single-script words."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quartercast.llm.arrays import offsets_from_sizes, reduce_segments
from quartercast.llm.words import TokenizedTexts, tokenize_runs

# Unicode blocks per script. Han and Japanese kana are written together, so they are treated as one script.
SCRIPT_RANGES = {
    "latin": [
        (0x41, 0x36F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFC)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "han_kana": [
        (0x3005, 0x30FF),
        (0x3400, 0x9FFF),
        (0xF900, 0xFAFF),
        (0xFF66, 0xFF9F),
        (0x20000, 0x323AF),
    ],
}
# Script IDs start at 1 in the order above. ID 0 marks word separators; the last ID covers letters of unlisted scripts.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
CODE_POINTS = 0x33500


class Alphabet(NamedTuple):
    """Lookup tables indexed by code point: letter flag, script ID (letters and marks only) and lowercase mapping."""

    letter: np.ndarray
    script: np.ndarray
    lower: np.ndarray

    def split(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return lowercase UTF-32 tokens, text offsets in code points, and a mask of texts that contain a letter."""
        strings = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        ]
        offsets = offsets_from_sizes(list(map(len, strings)))
        code_points = np.frombuffer(
            "".join(strings).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        is_letter, script_ids, lowercase = (
            table.take(code_points, mode="clip") for table in self
        )
        return (
            tokenize_runs(lowercase, script_ids, offsets),
            offsets,
            reduce_segments(np.logical_or, is_letter, offsets),
        )


@cache
def alphabet() -> Alphabet:
    """Build the lookup tables for all code points up to the last Unicode letter."""
    characters = list(map(chr, range(CODE_POINTS)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    script_ids = np.where(categories == "L", OTHER_SCRIPT, 0).astype(np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id * np.isin(
                categories[first : last + 1], ["L", "M"]
            )
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    return Alphabet(categories == "L", script_ids, lowercase)
