"""Align two tokenizations of a text batch at shared boundaries and count the linked token pairs."""

import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bannercast.llm.arrays import (
    run_start_mask,
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    row_sums,
    to_binary,
    to_lists,
)
from bannercast.llm.cache import ByteCache
from bannercast.llm.text import WHITESPACE_LEAD_BYTE_MASK, PRETOKENIZER_PROBE_TEXT
from bannercast.llm.workers import to_struct_array

ID_BITS = 20
ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, links array<long>"

_SPACE_MARKER = "▁"
# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Separators that can follow a token ID in the serialized format ``a1,a2|b1;a3|b2``.
_SEPARATORS = ",", "|", ";", ""
_AFTER_A, _AFTER_B, _AFTER_TEXT = 1, 2, 3


class _TokenRows(NamedTuple):
    """A ragged array of one tokenizer's IDs, with one row per text or per alignment group."""

    ids: np.ndarray
    offsets: np.ndarray


class TokenizerPair:
    """A byte-level ``tokenizers`` tokenizer (A) paired with a SentencePiece model (B).

    Neither may merge a word with the following space. Texts are split at those boundaries, and
    words are tokenized only if they miss a cache of up to ``cache_bytes``.
    """

    def __init__(self, tokenizer_json: bytes, model_proto: bytes, cache_bytes: int):
        self._a = Tokenizer.from_buffer(tokenizer_json)
        self._b = SentencePieceProcessor()
        self._a.no_padding()
        self._a.no_truncation()
        self._a.encode_special_tokens = True
        self._b.LoadFromSerializedProto(model_proto)
        self._surfaces = _byte_level_surfaces(self._a), _sentencepiece_surfaces(self._b)
        self._lengths = [
            pc.binary_length(surfaces).to_numpy() for surfaces in self._surfaces
        ]
        vocab_size = max(map(len, self._surfaces))
        self._labels = pa.array(
            f"{n}{sep}" for n in range(vocab_size) for sep in _SEPARATORS
        )
        self._cache = ByteCache(self._packed_ids, cache_bytes)

        probe = f" {PRETOKENIZER_PROBE_TEXT}".encode()
        (expected,) = self._packed_ids([probe])
        a, b = self._encode(pa.array([probe]))
        if (
            np.concatenate([a.ids, ~b.ids]).tobytes() != expected
            or vocab_size > 1 << ID_BITS
        ):
            raise ValueError(
                "these tokenizers do not split at spaces, or have too many ids"
            )

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``ALIGNMENT_SCHEMA`` columns; ``links`` holds each pair's count per text."""
        a, b = self._faithful_tokens(texts)
        a_ends, b_ends = (
            np.cumsum(lengths[tokens.ids])
            for lengths, tokens in zip(self._lengths, (a, b))
        )
        boundary_counts = np.zeros(a_ends.max(initial=0) + 1, np.int8)
        boundary_counts[a_ends] += 1
        boundary_counts[b_ends] += 1
        a_groups, b_groups = (
            _TokenRows(
                tokens.ids, np.append(0, np.flatnonzero(boundary_counts[ends] == 2) + 1)
            )
            for tokens, ends in ((a, a_ends), (b, b_ends))
        )
        offsets = np.searchsorted(a_groups.offsets, a.offsets)
        pairs, link_counts = _count_links(a_groups, b_groups, offsets)
        return to_struct_array(
            n_a=np.diff(a.offsets),
            n_b=np.diff(b.offsets),
            n_groups=np.diff(offsets),
            groups=self._spelled_out(a_groups, b_groups, offsets),
            pairs=pairs,
            links=link_counts,
        )

    def _faithful_tokens(self, texts: pa.Array) -> Iterator[_TokenRows]:
        """Yield A's tokens, then B's.

        A text gets no tokens if it is empty or if either tokenizer fails to round-trip its bytes.
        """
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        prefixed = prefixed.cast(pa.large_binary())
        encodings = self._encode(prefixed)
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for surfaces, tokens in zip(self._surfaces, encodings):
            data, starts = from_strings(surfaces.take(tokens.ids))
            is_valid &= pc.equal(
                to_binary(data, starts[tokens.offsets]), prefixed
            ).to_numpy(False)
        for ids, offsets in encodings:
            lengths = np.diff(offsets)
            yield _TokenRows(
                ids[np.repeat(is_valid, lengths)],
                lengths_to_offsets(lengths * is_valid),
            )

    def _encode(self, prefixed_texts: pa.Array) -> tuple[_TokenRows, _TokenRows]:
        data, offsets = from_strings(prefixed_texts)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (
            ~is_space[:-2] & is_space[1:-1] & ~WHITESPACE_LEAD_BYTE_MASK.take(data[2:])
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary(data, boundaries))
        packed = self._cache.get_all(words.dictionary.to_numpy(False).tolist())
        ids, starts = from_strings(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        ids = ids.view(np.int32)
        offsets = starts[np.searchsorted(boundaries, offsets)] // 4
        is_a = ids >= 0
        a_offsets = lengths_to_offsets(row_sums(is_a, offsets))
        return _TokenRows(ids[is_a], a_offsets), _TokenRows(
            ~ids[~is_a], offsets - a_offsets
        )

    def _packed_ids(self, words: list[bytes]) -> Iterator[bytes]:
        """For each word, pack A's token IDs followed by the bitwise complements of B's.

        The leading space is stripped for B, which adds its own.
        """
        texts = [word.decode() for word in words]
        a_encodings = self._a.encode_batch_fast(texts, add_special_tokens=False)
        b_encodings = self._b.encode([text[1:] for text in texts], num_threads=1)
        for a, b in zip(a_encodings, b_encodings):
            yield array("i", [*a.ids, *(~token_id for token_id in b)]).tobytes()

    def _spelled_out(
        self, a: _TokenRows, b: _TokenRows, offsets: np.ndarray
    ) -> pa.Array:
        sizes = np.stack([np.diff(a.offsets), np.diff(b.offsets)], axis=1).ravel()
        is_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        labels = np.empty(len(is_a), np.int32)
        ends = lengths_to_offsets(sizes)
        labels[is_a], labels[~is_a] = a.ids * len(_SEPARATORS), b.ids * len(_SEPARATORS)
        labels[ends[1::2] - 1] += _AFTER_A
        labels[ends[2::2] - 1] += _AFTER_B
        labels[ends[2 * offsets[1:][np.diff(offsets) > 0]] - 1] += (
            _AFTER_TEXT - _AFTER_B
        )
        data, starts = from_strings(self._labels.take(labels))
        return (
            to_binary(data, starts[ends[2 * offsets]])
            .cast(pa.binary())
            .view(pa.string())
        )


def _count_links(
    a: _TokenRows, b: _TokenRows, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Count the (A, B) token pairs that share an alignment group, per text.

    Pairing distinct IDs rather than occurrences keeps long runs of one letter cheap.
    """
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = map(
        _count_ids_per_group, (a, b)
    )
    b_group_sizes = np.bincount(b_groups)
    fanout = b_group_sizes[a_groups]
    b_indices = concat_ranges(lengths_to_offsets(b_group_sizes)[a_groups], fanout)
    a_keys = (row_numbers(offsets)[a_groups] << ID_BITS | a_ids) << ID_BITS
    keys = np.repeat(a_keys, fanout) | b_ids[b_indices]
    order = np.argsort(keys)
    keys = keys[order]
    link_counts = (np.repeat(a_counts, fanout) * b_counts[b_indices])[order]
    run_starts = np.flatnonzero(run_start_mask(keys))
    text_indices, pairs = np.divmod(keys[run_starts], 1 << 2 * ID_BITS)
    text_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
    return to_lists(pairs, text_offsets), to_lists(
        np.add.reduceat(link_counts, run_starts), text_offsets
    )


def _count_ids_per_group(
    groups: _TokenRows,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of group index, token ID and occurrence count."""
    keys = np.sort(row_numbers(groups.offsets) << ID_BITS | groups.ids)
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    return keys >> ID_BITS, keys & ((1 << ID_BITS) - 1), counts


def _byte_level_surfaces(tokenizer: Tokenizer) -> pa.Array:
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(non_printable, 0x100))
    tokens = (tokenizer.id_to_token(n) or "" for n in range(tokenizer.get_vocab_size()))
    surfaces = [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]
    return pa.array(surfaces, pa.large_binary())


def _sentencepiece_surfaces(model: SentencePieceProcessor) -> pa.Array:
    pieces = list(map(model.id_to_piece, range(model.get_piece_size())))
    if re.search(f"[^{_SPACE_MARKER}\n]{_SPACE_MARKER}", "\n".join(pieces)):
        raise ValueError("this SentencePiece model has pieces of several words")
    surfaces = [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(n)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for n, piece in enumerate(pieces)
    ]
    return pa.array(surfaces, pa.large_binary())
