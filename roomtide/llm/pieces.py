"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtide.llm.texts import Texts

# Pre-tokenization regex used by common byte-level BPE vocabularies. Implemented by `split`.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_UNICODE_PLANE_SIZE = 1 << 16
# Control characters that Arrow treats as whitespace but the regex does not.
_SEPARATORS = slice(0x1C, 0x20)


def character_classes() -> np.ndarray:
    """Build a lookup table from each code point to its character class in the regex."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    for plane_start in range(0, len(char_classes), _UNICODE_PLANE_SIZE):
        code_points = np.arange(
            plane_start, plane_start + _UNICODE_PLANE_SIZE, dtype="<u4"
        )
        data = code_points.tobytes().decode("utf-32-le", "replace").encode()
        starts = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) >> 6 != 0b10)
        characters = Texts(data, starts).to_arrow().view(pa.string())
        for char_class, predicate in predicates.items():
            char_classes[code_points[np.asarray(predicate(characters))]] = char_class
    char_classes[_SEPARATORS] = _OTHER
    return char_classes


def split(texts: Texts, char_classes: np.ndarray) -> Texts:
    """Split texts into `PRETOKENIZE_PATTERN` matches that cover every byte, even invalid UTF-8.

    A piece boundary depends only on the surrounding characters, so all positions are evaluated
    with vectorized operations instead of running the regex match by match.
    """
    num_bytes = len(texts.data)
    data = np.frombuffer(texts.data + bytes(4), np.uint8)
    byte_classes = _byte_classes(data, char_classes)
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[texts.offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of a whitespace run. An ASCII space attaches to the next piece.
    last_spaces = np.flatnonzero(
        (byte_classes[:-1] == _SPACE) & is_split[1:] & ~is_text_boundary[1:]
    )
    is_split[last_spaces + 1] = data[last_spaces] != ord(" ")
    for _ in range(2):
        last_spaces -= (data[last_spaces] >> 6 == 0b10) & ~is_text_boundary[last_spaces]
    is_split[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_text_boundary[matches + offset]
            ]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
    return Texts(texts.data, np.flatnonzero(is_split[: num_bytes + 1]))


def _byte_classes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the class of the character containing each byte. ``data`` must end with padding."""
    ascii_classes = char_classes[:128].tobytes() + bytes([_OTHER]) * 128
    byte_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_indices[widths == width]
        code_points = (data[starts] & (0x7F >> width)).astype(np.intp)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        byte_classes[starts[:, None] + np.arange(width)] = char_classes.take(
            code_points, mode="clip"
        )[:, None]
    return byte_classes
