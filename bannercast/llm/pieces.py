"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models."""

import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bannercast.llm.arrays import (
    distinct,
    from_lists,
    from_strings,
    concat_ranges,
    to_binary,
    to_lists,
)
from bannercast.llm.cache import ByteCache
from bannercast.llm.text import to_code_points
from bannercast.llm.workers import (
    PerTask,
    map_chunks,
    to_struct_array,
    sanitize_text,
    with_computed_fields,
)

# SentencePiece model format: the whitespace marker, protobuf field numbers and enum values.
_SPACE = "▁"
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZES_SPACES = 4
_ESCAPES_SPACES = 5
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_BPE_MODEL_TYPE = 2

_PAIR_BITS = 20
_CACHE_BYTES = 48 << 20
_CHUNK_IDS = 1 << 17
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", audit_every: int = 32
) -> DataFrame:
    """Add ``piece_ids``, the token ids as sentencepiece would encode them, without BOS or EOS.

    Null or empty text yields an empty array. In each Arrow batch, every ``audit_every``-th row is
    checked against the sentencepiece library, and a mismatch fails the job. Set it to 1 to check
    every row. Does not shuffle.
    """
    model = _broadcast_model(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(piece_ids=_encode_batch(model.value, texts, audit_every))

    return with_computed_fields(
        docs, encode, sanitize_text(text_col), "piece_ids array<int>"
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "piece_ids", audit_every: int = 32
) -> DataFrame:
    """Add ``decoded``, the text that sentencepiece would decode from an array of token ids.

    Null arrays are treated as empty, null ids are skipped, and out-of-range ids raise an error.
    See ``encode_pieces`` for ``audit_every``.
    """
    model = _broadcast_model(df.sparkSession, model_path)

    def decode(id_lists: pa.Array) -> pa.StructArray:
        return to_struct_array(
            decoded=_decode_batch(model.value, _drop_nulls(id_lists), audit_every)
        )

    return with_computed_fields(
        df, decode, F.coalesce(ids_col, F.array()), "decoded string"
    )


def round_trip_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", audit_every: int = 32
) -> DataFrame:
    """Fuse ``encode_pieces`` and ``decode_pieces`` so each task needs only one Python worker."""
    model = _broadcast_model(docs.sparkSession, model_path)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = _encode_batch(model.value, texts, audit_every)
        return to_struct_array(
            piece_ids=ids, decoded=_decode_batch(model.value, ids, audit_every)
        )

    return with_computed_fields(
        docs,
        round_trip,
        sanitize_text(text_col),
        "piece_ids array<int>, decoded string",
    )


def _broadcast_model(spark: SparkSession, path: str) -> PerTask:
    return PerTask(spark, PieceModel(Path(path).read_bytes()))


def _encode_batch(model: "PieceModel", texts: pa.Array, audit_every: int) -> pa.Array:
    ids = map_chunks(model.encode, texts)
    return _audit_results(ids, model.library.encode, texts, audit_every)


def _decode_batch(
    model: "PieceModel", id_lists: pa.Array, audit_every: int
) -> pa.Array:
    texts = map_chunks(model.decode, id_lists, _CHUNK_IDS)
    return _audit_results(texts, model.library.decode, id_lists, audit_every)


def _audit_results(
    results: pa.Array, reference_fn: Callable, inputs: pa.Array, audit_every: int
) -> pa.Array:
    for row in range(0, len(inputs), audit_every):
        if reference_fn(inputs[row].as_py()) != results[row].as_py():
            raise ValueError(
                f"the sentencepiece library disagrees about row {row} of a batch"
            )
    return results


class PieceModel:
    """A SentencePiece BPE model parsed from serialized bytes. Other model types are rejected.

    Out-of-vocabulary characters are encoded as bytes. Without byte fallback, each run of them maps
    to a single unknown id. User-defined pieces are matched whole and never merged. Normalization is
    delegated to the sentencepiece library if the model remaps characters or collapses whitespace.
    """

    def __init__(self, content: bytes):
        fields = list(_iter_protobuf_fields(content))
        trainer, normalizer, denormalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value for field_num, value in fields if field_num == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_num, value in fields
            if field_num == _PIECES
        ]
        texts = [piece[_TEXT].decode() for piece in pieces]
        piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
        _check_supported(trainer, normalizer, denormalizer, piece_types)

        def get_piece_ids(piece_type: int) -> dict[str, int]:
            return {
                text: piece_id
                for piece_id, text in enumerate(texts)
                if piece_types[piece_id] == piece_type
            }

        collapses_spaces = bool(normalizer.get(_SQUEEZES_SPACES, True))
        self._content = content
        self._rewrites = collapses_spaces or bool(normalizer.get(_CHARACTER_MAP))
        self._prefix = _SPACE if normalizer.get(_DUMMY_PREFIX, True) else ""
        self._ids = get_piece_ids(_NORMAL)
        self._costs = {
            text: -pieces[piece_id].get(_SCORE, 0.0)
            for text, piece_id in self._ids.items()
        }
        self._byte_ids = {
            int(text[1:-1], 16): piece_id
            for text, piece_id in get_piece_ids(_BYTE).items()
        }
        self._user_ids = get_piece_ids(_USER_DEFINED)
        self._unknown_id = piece_types.index(_UNKNOWN)
        self._is_control = np.array(piece_types) == _CONTROL
        self._is_silent_at_start = self._is_control | [
            collapses_spaces and t == _SPACE for t in texts
        ]

        bigrams = {text[i : i + 2] for text in self._ids for i in range(len(text) - 1)}
        self._inside_piece = np.zeros(1 << _PAIR_BITS, bool)
        self._inside_piece[_pair_slots(to_code_points(list(bigrams))[0])[::2]] = True
        self._characters = to_code_points(
            [text for text in self._ids if len(text) == 1]
        )[0]

        unk_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        stripped_texts = [
            text.removeprefix(_SPACE if collapses_spaces else self._prefix)
            for text in texts
        ]
        self._surfaces = pa.array(
            [
                _surface_bytes(text, piece_type, unk_surface)
                for text, piece_type in zip(texts + stripped_texts, piece_types * 2)
            ],
            pa.large_binary(),
        )

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return independently encodable UTF-32 segments and each text's offset into them.

        Texts are split between characters that are never adjacent in a piece, since no BPE merge
        can cross such a boundary.
        """
        normalized = list(map(self._normalized, texts.to_pylist()))
        code_points, offsets = to_code_points(normalized)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._inside_piece.take(_pair_slots(code_points))
        if not self._byte_ids:
            in_vocab = np.isin(code_points, self._characters)
            is_boundary[1:-1] &= in_vocab[:-1] | in_vocab[1:]
        for start, end in self._user_defined_spans(normalized, offsets):
            is_boundary[start:end] = False
            is_boundary[[start, end]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(code_points, boundaries), np.searchsorted(boundaries, offsets)

    def lengths(self, segments: pa.Array) -> list[int]:
        """Return the token count of each segment."""
        return [len(self._packed_ids(segment)) // 4 for segment in segments.to_pylist()]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Each distinct segment is encoded once and cached."""
        segments, offsets = self.split(texts)
        segments = pc.dictionary_encode(segments)
        packed = self._cache.get_all(segments.dictionary.to_numpy(False).tolist())
        ids, byte_offsets = from_strings(
            pa.array(packed, pa.large_binary()).take(segments.indices)
        )
        return to_lists(ids.view(np.int32), byte_offsets[offsets] // 4)

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each list of ids. Control tokens emit no text but terminate a byte sequence."""
        ids, offsets = from_lists(id_lists)
        vocab_size = len(self._is_control)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(f"piece ids must be from 0 to {vocab_size - 1}")
        # Use surface forms without the leading space through each text's first visible piece.
        visible_idx = np.append(
            np.flatnonzero(~self._is_silent_at_start[ids]), len(ids)
        )
        prefix_ends = np.minimum(
            visible_idx[np.searchsorted(visible_idx, offsets[:-1])] + 1, offsets[1:]
        )
        surface_idx = ids.astype(np.int64)
        surface_idx[
            concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])
        ] += vocab_size
        data, byte_offsets = from_strings(self._surfaces.take(surface_idx))
        boundaries = distinct(
            np.concatenate([offsets, np.flatnonzero(self._is_control[ids])])
        )
        parts = [
            _decode_utf8(part)
            for part in to_binary(data, byte_offsets[boundaries]).to_pylist()
        ]
        rows = to_lists(
            pa.array(parts, pa.string()), np.searchsorted(boundaries, offsets)
        )
        return pc.binary_join(rows, "")

    def merge(self, segment: str) -> Iterator[str]:
        """Apply BPE merges, taking the highest-scoring pair first and the leftmost on ties.

        Adjacent pairs that form a vocabulary piece are held in a heap. Stale entries, whose symbols
        have already been merged with others, are skipped when popped.
        """
        get_cost, length = self._costs.get, len(segment)
        symbol_ends = list(range(1, length + 1))
        prev_starts = list(range(-1, length))
        heap = [
            (cost, start, start + 2)
            for start in range(length - 1)
            if (cost := get_cost(segment[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = symbol_ends[start]
            if not 0 < middle < end or symbol_ends[middle] != end:
                continue
            symbol_ends[start], symbol_ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (cost := get_cost(segment[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (cost, prev_starts[start], end))
            if (
                end < length
                and (cost := get_cost(segment[start : symbol_ends[end]])) is not None
            ):
                heappush(heap, (cost, start, symbol_ends[end]))
        start = 0
        while start < length:
            yield segment[start : (start := symbol_ends[start])]

    def _normalized(self, text: str) -> str:
        if self._rewrites:
            return self.library.normalize(text)
        return text and self._prefix + text.replace(" ", _SPACE)

    def _user_defined_spans(
        self, texts: list[str], offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        if self._user_ids:
            longest_match_pattern = "|".join(
                map(re.escape, sorted(self._user_ids, reverse=True))
            )
            for text, offset in zip(texts, offsets):
                for match in re.finditer(longest_match_pattern, text):
                    yield offset + np.array(match.span())

    @cached_property
    def _cache(self) -> ByteCache:
        return ByteCache(partial(map, self._packed_ids), _CACHE_BYTES)

    def _packed_ids(self, segment: bytes) -> bytes:
        text = segment.decode("utf-32-le")
        if text in self._user_ids:
            return array("i", [self._user_ids[text]]).tobytes()
        ids = array("i")
        for symbol in self.merge(text):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            elif not ids or ids[-1] != self._unknown_id:
                ids.append(self._unknown_id)
        return ids.tobytes()


def _check_supported(
    trainer: dict, normalizer: dict, denormalizer: dict, piece_types: list[int]
) -> None:
    checks = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "rewrites decoded text": denormalizer.get(_CHARACTER_MAP),
        "leaves spaces unmarked": not normalizer.get(_ESCAPES_SPACES, True),
        "has unused pieces": _UNUSED in piece_types,
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"unsupported SentencePiece model: it {', '.join(errors)}")


def _pair_slots(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points to a slot. A collision only causes a missed split."""
    return (code_points[:-1] * 4099 + code_points[1:]) & ((1 << _PAIR_BITS) - 1)


def _surface_bytes(text: str, piece_type: int, unk_surface: bytes) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_UNKNOWN: unk_surface, _CONTROL: b""}.get(
        piece_type, text.replace(_SPACE, " ").encode()
    )


def _drop_nulls(id_lists: pa.Array) -> pa.Array:
    if not id_lists.flatten().null_count:
        return id_lists
    rows = [
        [value for value in row if value is not None] for row in id_lists.to_pylist()
    ]
    return pa.array(rows, id_lists.type)


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield protobuf ``(field number, value)`` pairs. Supports varints, floats and byte strings."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    readers = {
        0: read_varint,
        2: lambda: stream.read(read_varint()),
        5: lambda: struct.unpack("<f", stream.read(4))[0],
    }
    while stream.tell() < len(message):
        field_num, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("not a SentencePiece model")
        yield field_num, readers[wire_type]()
