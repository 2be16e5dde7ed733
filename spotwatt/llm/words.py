"""Zero-copy pre-tokenization of an Arrow batch of texts into words for a byte-level tokenizer.

A word includes its leading whitespace and ends before ASCII whitespace or between a letter and sentence punctuation.
No token spans such a boundary, so tokenizing each word separately gives the same ids as tokenizing the whole text.
"""

import unicodedata

import numpy as np
import pyarrow as pa

_OTHER, _LETTER, _SPACE, _MARK = range(4)
# Some Unicode versions classify these as whitespace. Treating them as such is safe: at worst, a boundary is missed.
_AMBIGUOUS_WHITESPACE = "\u180e\u200b\ufeff"


def _classify_char(char: str) -> int:
    """Return a character's class. Letters are limited to Unicode 3.2 so that every tokenizer recognizes them."""
    if char.isspace() or char in _AMBIGUOUS_WHITESPACE:
        return _SPACE
    if char.isalpha() and unicodedata.ucd_3_2_0.category(char).startswith("L"):
        return _LETTER
    return _MARK if char in ".,;:!?" else _OTHER


_CHAR_CLASSES = np.array([_classify_char(chr(code)) for code in range(2**16)], np.uint8)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words that concatenate back to the original. The input must not contain nulls."""
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    content = (texts.buffers()[2] or pa.py_buffer(b""))[
        int(offsets[0]) : int(offsets[-1])
    ]
    data = np.frombuffer(content, np.uint8)
    offsets = offsets - offsets[0]
    # Find candidate boundaries: ASCII whitespace and sentence punctuation all sort before "A".
    ends = np.flatnonzero(data[1:] < ord("A"))
    prev_class = _char_classes_ending_at(data, ends)
    next_byte = data[1:][ends]
    is_space = (next_byte == ord(" ")) | (
        (next_byte >= ord("\t")) & (next_byte <= ord("\r"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:][ends] = (is_space & (prev_class != _SPACE)) | (
        (_CHAR_CLASSES[next_byte] == _MARK) & (prev_class == _LETTER)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), content
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets).astype(np.int32), words
    )


def _char_classes_ending_at(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Classify the UTF-8 character whose last byte is at each index in ``ends``. Four-byte ones are ``_OTHER``."""
    last_byte = data[ends]
    classes = _CHAR_CLASSES[last_byte]
    multibyte = np.flatnonzero(last_byte >= 0x80)
    low, middle, high = (
        data.take(ends[multibyte] - offset, mode="clip").astype(np.uint16)
        for offset in range(3)
    )
    lower_bits = (middle & 0x3F) << 6 | low & 0x3F
    classes[multibyte] = _CHAR_CLASSES[
        np.select([middle >= 0xC0, high >= 0xE0], [lower_bits, high << 12 | lower_bits])
    ]
    return classes
