"""The stages together, on a corpus that is made up for the test."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from bannercast.llm.tables import (
    SENTENCEPIECE_MODEL,
    read_table,
    resolve_tokenizer_path,
)
from bannercast.storage.scratch import materialize
from tests.llm.support import LONG_TEXT, random_text, add_conflicting_columns
from tests.support import assert_same_rows, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}
FOOTER = random_text(9001, 12)
ITEM = random_text(9002, 30)


def write_corpus(spark, output_dir, **tables) -> str:
    for table, schema in SCHEMAS.items():
        make_df(spark, tables.get(table, []), schema).write.parquet(
            str(output_dir / f"{table}.parquet")
        )
    return str(output_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    clean = [(n, random_text(n, 80)) for n in range(60)]
    clean += [(60, None), (61, ""), (62, LONG_TEXT), (None, "x")]
    toxic = [(n, random_text(n, 80) + " snarkfiend" * 3) for n in range(500, 530)]
    # If this toxic document reached line deduplication, it would be the one to retain the footer.
    toxic.append((530, f"{toxic[0][1]}\n{FOOTER}"))
    with_footer = [(n, f"{random_text(n, 80)}\n{FOOTER}") for n in range(200, 205)]
    footer_deduped = [(n, random_text(n, 80)) for n in range(200, 204)] + with_footer[
        -1:
    ]
    duplicates = [(300, random_text(1, 80)), (301, random_text(2, 78)), clean[3]]
    contaminated = [(400, f"{random_text(400, 80)} {ITEM}")]
    rows = clean + toxic + with_footer + duplicates + contaminated
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (n, text, None, "web", text and len(text) or None) for n, text in rows
        ],
        labels=[(n, int(n >= 500)) for n in [*range(60), *range(500, 525)]],
        benchmark=[(1, ITEM), (2, None)],
    )
    expected_by_stage = [
        clean + with_footer + duplicates + contaminated,
        clean + footer_deduped + duplicates + contaminated,
        clean + footer_deduped + contaminated,
        clean + footer_deduped,
    ]
    docs = original = read_table(spark, data_dir, "documents")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(
            stage(spark, add_conflicting_columns(docs, "is_toxic", "kept"), data_dir)
        )
        assert docs.dtypes == original.dtypes
        assert_same_rows(
            docs, [(n, t, None, "web", t and len(t) or None) for n, t in expected]
        )

    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    tokens = corpus_pipeline.tokenize(
        spark, add_conflicting_columns(docs, "piece_ids"), data_dir
    )
    expected = [
        (n, tokenizer.encode(text or ""), True) for n, text in expected_by_stage[-1]
    ]
    assert_same_rows(tokens.select("doc_id", "piece_ids", "round_trips"), expected)


def test_empty_corpus_produces_single_empty_table(spark, tmp_path, shared):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
    assert len(list(shared.glob("scratch-*"))) == 1


def test_pipeline_removes_duplicates_and_contamination_and_preserves_other_text(
    spark, medium_dir
):
    input_texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    items = [row.text for row in read_table(spark, medium_dir, "benchmark").collect()]
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    rows = corpus_pipeline.run(spark, medium_dir).collect()
    output_texts = {row.doc_id: tokenizer.decode(row.piece_ids) for row in rows}
    assert (
        0.7 * len(input_texts)
        < len(rows)
        == len(output_texts)
        < 0.95 * len(input_texts)
    )
    non_blank_texts = [text for text in output_texts.values() if text.strip()]
    assert len(set(non_blank_texts)) == len(non_blank_texts)
    assert not any(item in text for item in items for text in non_blank_texts)
    for doc_id, text in output_texts.items():
        input_lines = iter(input_texts[doc_id].split("\n"))
        assert not text or all(line in input_lines for line in text.split("\n"))
