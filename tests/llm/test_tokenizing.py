"""Tests for SentencePiece ids and token counts against the reference tokenizer libraries."""

import re
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from bannercast.llm.pieces import PieceModel, decode_pieces, encode_pieces
from bannercast.llm.queries import document_token_counts, piece_round_trip
from bannercast.llm.tables import (
    SENTENCEPIECE_MODEL,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from bannercast.llm.token_counts import TokenCounter, WordTokenizer, count_tokens
from tests.llm.support import (
    assert_extra_columns_survive,
    edge_case_rows,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, physical_plan

hypothesis_settings = settings(deadline=None, database=None, max_examples=300)
FRAGMENTS = [*" \n\r\t.,'<|>=19aZsé▁̸́ \u0085\x1c", "  ", "the", "'ll", "<|endoftext|>"]
texts = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def encode_model_section(field_number: int, content: bytes) -> bytes:
    """Encode a short length-delimited protobuf field. Its settings override earlier ones in the model."""
    return bytes([field_number << 3 | 2, len(content)]) + content


def without_dummy_prefix(content: bytes) -> bytes:
    return content + encode_model_section(3, b"\x18\x00")


def with_nfkc_and_squeezed_spaces(content: bytes) -> bytes:
    normalizer_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    return content + normalizer_proto + encode_model_section(3, b"\x20\x01")


def without_byte_fallback(content: bytes) -> bytes:
    with_control_pieces = re.sub(rb"(?s)(<0x..>\x15.{4}\x18)\x06", b"\\1\x03", content)
    return with_control_pieces + encode_model_section(2, b"\x98\x02\x00")


def with_user_defined_pieces(content: bytes) -> bytes:
    pieces = ("<|endoftext|>", "<|end", "e<", "9'll")
    return content + b"".join(
        encode_model_section(1, encode_model_section(1, p.encode()) + b"\x18\x04")
        for p in pieces
    )


@pytest.fixture(
    scope="module",
    params=[
        without_dummy_prefix,
        with_nfkc_and_squeezed_spaces,
        without_byte_fallback,
        with_user_defined_pieces,
    ],
)
def variant(request, model_path):
    content = request.param(Path(model_path).read_bytes())
    return PieceModel(content), SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def counter_and_tokenizer(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    counter = TokenCounter(WordTokenizer(tokenizer_json.encode()), cache_size=50)
    counter.fill_table(pa.array([b" the", b"the", b".", b" "]))
    return counter, Tokenizer.from_str(tokenizer_json)


def length_by(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@hypothesis_settings
@given(texts)
def test_encoding_matches_reference(model, library, batch):
    assert model.encode(pa.array(batch)).to_pylist() == library.encode(batch)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31999), max_size=12), min_size=1
    )
)
def test_decoding_arbitrary_ids_matches_reference(model, library, rows):
    decoded = model.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(row) for row in rows]


@hypothesis_settings
@given(texts)
def test_model_variant_encoding_and_counts_match_reference(variant, batch):
    model, library = variant
    expected = library.encode(batch)
    assert model.encode(pa.array(batch)).to_pylist() == expected
    assert TokenCounter(model, 50).count(pa.array(batch)).to_pylist() == list(
        map(len, expected)
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 35, 200, 259, 264, 28705, 28708])), min_size=1
    )
)
def test_model_variant_decoding_of_spaces_and_control_tokens_matches_reference(
    variant, rows
):
    model, library = variant
    decoded = model.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(row) for row in rows]


def test_equal_score_pairs_merge_left_to_right(model, library):
    padded_texts = [" " * length + "x" for length in range(70)]
    assert model.encode(pa.array(padded_texts)).to_pylist() == library.encode(
        padded_texts
    )


def test_rejects_out_of_range_ids_and_unsupported_model_types(model, model_path):
    with pytest.raises(ValueError, match="from 0 to 31999"):
        model.decode(pa.array([[32000]]))
    # The appended trainer spec overrides the original and sets the model type to unigram.
    with pytest.raises(ValueError, match="merge type"):
        PieceModel(Path(model_path).read_bytes() + b"\x12\x02\x18\x01")


def test_encode_and_decode_pieces_handle_edge_cases(spark, model_path, library):
    docs = add_conflicting_columns(
        documents(spark, edge_case_rows()), "piece_ids", "decoded"
    )
    encoded = encode_pieces(docs, model_path, audit_every=1)
    result = decode_pieces(encoded, model_path, audit_every=1)
    expected_ids = [
        (doc_id, library.encode(text or "")) for doc_id, text in edge_case_rows()
    ]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in expected_ids]
    assert_same_rows(result.select("doc_id", "piece_ids", "decoded"), expected)
    assert_extra_columns_survive(result)
    assert (
        decode_pieces(encode_pieces(docs.limit(0), model_path), model_path).collect()
        == []
    )


def test_null_ids_are_skipped_and_invalid_utf8_is_replaced(spark, model_path, library):
    null_ids_df = make_df(
        spark, [(None,), ([None, 264, None],)], "piece_ids array<int>"
    )
    assert [
        row.decoded for row in decode_pieces(null_ids_df, model_path).collect()
    ] == ["", "a"]
    # The second byte is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert encode_pieces(
        invalid_utf8_df, model_path
    ).first().piece_ids == library.encode("a�")


def test_piece_round_trip(spark, small_dir, library):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected = []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "")
        ids_csv = ",".join(map(str, ids))
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                hash_text(ids_csv),
                hash_text(library.decode(ids)),
            )
        )
    result = piece_round_trip(spark, small_dir)
    assert physical_plan(result).count("ArrowEvalPython") == 1
    assert_same_rows(result, expected)


@hypothesis_settings
@given(texts)
def test_token_counts_match_reference(counter_and_tokenizer, batch):
    counter, tokenizer = counter_and_tokenizer
    assert counter.count(pa.array(batch)).to_pylist() == [
        length_by(tokenizer, t) for t in batch
    ]


def test_rejects_unsupported_pre_tokenizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer.add_prefix_space = True
    with pytest.raises(ValueError, match="does not split"):
        WordTokenizer(tokenizer.to_str().encode())


def test_count_tokens_handles_edge_cases_with_small_lookup_table(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    docs = add_conflicting_columns(documents(spark, edge_case_rows()), "n_tokens")
    result = count_tokens(docs, path, table_size=5, cache_size=20)
    expected = [
        (doc_id, length_by(tokenizer, text)) for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(result.select("doc_id", "n_tokens"), expected)
    assert_extra_columns_survive(result)
    assert count_tokens(docs.limit(0), path).collect() == []


def test_count_tokens_with_sentencepiece_model(spark, model_path, library):
    result = count_tokens(documents(spark, edge_case_rows()), model_path, table_size=50)
    expected = [
        (doc_id, len(library.encode(text or ""))) for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(result.select("doc_id", "n_tokens"), expected)


def test_document_token_counts(spark, small_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            n := length_by(tokenizer, doc["text"]),
            n > 2048,
        )
        for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    result = document_token_counts(spark, small_dir)
    assert "Exchange" not in physical_plan(result)
    assert_same_rows(result, expected)
