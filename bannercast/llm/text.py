"""Extract characters, words and character n-grams from a batch of texts as ragged arrays."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from bannercast.llm.arrays import from_strings, hash_spans, lengths_to_offsets, row_sums

ASCII_WHITESPACE = b" \t\n\v\f\r"
# Bytes that can start a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Covers every kind of split boundary, to verify that a tokenizer also splits at each of them.
PRETOKENIZER_PROBE_TEXT = (
    "It's the  end, we'll say: A1 b-c (d).\n\n\tNew é è 12345 x_y\r\n  z 한국어 ... ! "
)

# An odd 32-bit multiplier with good bit mixing: the prime nearest 2^32 / golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) for text in texts])


@cache
def _unicode_categories() -> np.ndarray:
    """Return the major Unicode category of every code point."""
    categories = "".join(
        unicodedata.category(chr(cp))[0] for cp in range(sys.maxunicode + 1)
    )
    return np.frombuffer(categories.encode(), np.uint8)


@cache
def _build_lowercase_table(categories: bytes) -> np.ndarray:
    """Map code points in the given major categories to lowercase, and all others to 0."""
    code_points = np.flatnonzero(np.isin(_unicode_categories(), list(categories)))
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[code_points] = [ord(chr(cp).lower()[0]) for cp in code_points.tolist()]
    return table


def has_letter(texts: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(texts.to_pylist())
    return row_sums(_unicode_categories().take(code_points) == ord("L"), offsets) > 0


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the tokens delimited by ASCII whitespace, with A-Z lowercased."""
    data, offsets = from_strings(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    return _hash_runs(
        data, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r"))), offsets
    )


def hash_alphanumeric_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lowercased runs of letters, marks and digits.

    Chinese and Japanese are written without spaces, so each of their characters is its own token.
    """
    code_points, offsets = to_code_points(texts.to_pylist())
    letters = _build_lowercase_table(b"LMN").take(code_points)
    cjk_positions = np.flatnonzero((letters >= ord("ぁ")) & (letters <= 0x9FFF))
    return _hash_runs(letters, letters > 0, offsets, cjk_positions, cjk_positions + 1)


def _hash_runs(
    code_units: np.ndarray,
    in_token: np.ndarray,
    offsets: np.ndarray,
    *boundaries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation = np.zeros(len(code_units) + 1, bool)
    is_continuation[1:-1] = in_token[1:] & in_token[:-1]
    is_continuation[np.concatenate([offsets, *boundaries])] = False
    starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
    hashes = hash_spans(
        code_units.view(np.uint8),
        starts * code_units.itemsize,
        ends * code_units.itemsize,
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_char_ngrams(
    texts: pa.Array, sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield 32-bit hashes of every word's n-grams. The high bits are best mixed.

    A word is a lowercased run of letters and marks, padded with a boundary marker at each end.
    """
    code_points, offsets = to_code_points([f" {text} " for text in texts.to_pylist()])
    letters = _build_lowercase_table(b"LM").take(code_points)
    is_letter = letters > 0
    hashes = letters * _HASH_MULTIPLIER
    in_word = is_letter
    can_extend = np.ones(len(is_letter), bool)
    for size in range(1, sizes.stop):
        if size > 1:
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + letters[size - 1 :] + size
            ) * _HASH_MULTIPLIER
            in_word = is_letter[:-1] | is_letter[1:] if size == 2 else can_extend[:-1]
            can_extend = can_extend[:-1] & is_letter[size - 1 :]
        if size in sizes:
            starts = np.flatnonzero(in_word)
            yield hashes[starts], np.searchsorted(starts, offsets)
