"""Test the built-in corpus queries on the sample tables."""

import hashlib
import math
import struct
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelfspark.llm import queries, queries_sql
from tests.llm.support import collect_by_id, validate_and_count_sequences, pattern_spans
from tests.support.compare import assert_tables_equal, collect_tuples


@pytest.fixture(scope="module")
def texts(corpus_sql):
    return dict(
        collect_tuples(corpus_sql("SELECT doc_id, coalesce(text, '') FROM documents"))
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
    ],
    ids=["lines", "search", "near duplicates"],
)
def test_matches_reference_sql(spark, data_dir, corpus_sql, query, sql):
    assert_tables_equal(query(spark, data_dir), corpus_sql(sql))


def test_toxicity_error_rates_on_held_out_documents(spark, data_dir, corpus_sql):
    rows = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in rows.items()
    )
    labels = collect_tuples(
        corpus_sql("SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL")
    )
    outcomes = [(toxic, rows[n].predicted) for n, toxic in labels if rows[n].held_out]
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))


def test_language_accuracy_on_held_out_documents(spark, data_dir, corpus_sql):
    rows = collect_by_id(queries.document_languages(spark, data_dir))
    labels = collect_tuples(
        corpus_sql("SELECT doc_id, lang FROM documents WHERE lang || text IS NOT NULL")
    )
    is_correct = [rows[n].lang_pred == lang for n, lang in labels if rows[n].held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_sentencepiece_ids_match_reference_on_full_texts(spark, data_dir, texts):
    reference = sentencepiece.SentencePieceProcessor(
        queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    rows = collect_by_id(queries.sentencepiece_ids(spark, data_dir))
    assert all(row.parity and row.round_trip for row in rows.values())
    assert all(
        rows[doc_id].ids == reference.encode(text) for doc_id, text in texts.items()
    )


def test_packed_sequences_contain_all_tokens_with_low_padding(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    ids = {doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)}
    chunks = queries.packed_sequences(spark, data_dir).collect()
    n_tokens = sum(map(len, ids.values()))
    for chunk in chunks:
        token_ids = ids[chunk.doc_id][chunk.start : chunk.start + 4096]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *token_ids)
        )
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert validate_and_count_sequences(chunks, 4096) <= math.ceil(
        1.01 * n_tokens / 4096
    )


def test_secret_spans_match_reference_with_few_extra_detections(spark, data_dir, texts):
    rows = collect_by_id(queries.secret_spans(spark, data_dir))
    n_docs_with_extra_spans = 0
    for doc_id, text in texts.items():
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in pattern_spans(text)
        )
        assert (
            rows[doc_id].base_sha256
            == hashlib.sha256(expected_spans.encode()).hexdigest()
        )
        assert rows[doc_id][1:4] == tuple(
            map(expected_spans.count, ("assign", "access", "hex"))
        )
        n_docs_with_extra_spans += rows[doc_id].spans != expected_spans
    assert n_docs_with_extra_spans <= 0.002 * len(texts)


def test_near_duplicate_embedding_link_counts_match_sql(spark, data_dir, corpus_sql):
    expected = corpus_sql(
        """SELECT a.vec_id, count(b.vec_id) AS n_links FROM embeddings a LEFT JOIN embeddings b
           ON a.label = b.label AND a.vec_id <> b.vec_id
              AND list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.98
           GROUP BY a.vec_id"""
    )
    actual = queries.near_duplicate_embeddings(spark, data_dir)
    assert_tables_equal(actual.select("vec_id", "n_links"), expected)
