"""Pre-tokenization: split a text into the pieces that byte-level BPE encodes independently.

Regex engines support different Unicode versions, so they disagree on whether a recently assigned character
is a letter. The pattern's character classes are therefore expanded to the code points that ``tiktoken`` matches.
"""

from __future__ import annotations

import re
import sys
from functools import cache
from itertools import chain, groupby

import tiktoken

# The GPT-2 pre-tokenization pattern. Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The same pattern, with placeholders for its character classes: letters, numbers and whitespace.
_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{s}{L}{N}]+|[{s}]+(?![^{s}])|[{s}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "s": r"\s"}

_MAX_BMP_CODE_POINT = 0xFFFF
_SURROGATES = range(0xD800, 0xE000)


class Splitter:
    """Pre-tokenizer that matches ``SPLIT_PATTERN``. Instances can be serialized and sent to executors."""

    def __init__(self) -> None:
        self._basic_plane = _compile_pattern(_MAX_BMP_CODE_POINT)
        self._all_planes = _compile_pattern(sys.maxunicode)

    def split(self, text: str) -> list[str]:
        """Split a text into pieces. BMP-only character classes compile to bitmaps; others need slower range lists."""
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._basic_plane if is_bmp_only else self._all_planes).findall(text)


def _compile_pattern(max_code_point: int) -> re.Pattern[str]:
    """Compile the split pattern for texts with code points up to ``max_code_point``."""
    class_ranges = {
        name: _format_code_point_ranges(
            [code for code in code_points if code <= max_code_point]
        )
        for name, code_points in _get_class_code_points().items()
    }
    return re.compile(_PATTERN_TEMPLATE.format(**class_ranges))


def _format_code_point_ranges(code_points: list[int]) -> str:
    runs = (
        [code for _, code in run]
        for _, run in groupby(enumerate(code_points), lambda entry: entry[1] - entry[0])
    )
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


@cache
def _get_class_code_points() -> dict[str, list[int]]:
    """Return the code points of each character class, relying on ``tiktoken`` dropping text its pattern does not match."""
    all_characters = "".join(
        map(
            chr,
            chain(
                range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
            ),
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def match_code_points(pattern: str) -> list[int]:
        encoding = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        return list(map(ord, bytes(encoding.encode_ordinary(all_characters)).decode()))

    return {
        name: match_code_points(pattern) for name, pattern in _CHARACTER_CLASSES.items()
    }
