"""Test encoding and decoding parity between the converted tokenizer and SentencePiece."""

import random
import struct

import pytest
import sentencepiece

from shelfspark import runtime
from shelfspark.llm import piece_codec, piece_model, queries, word_cache
from tests.llm import support
from tests.llm.support import collect_by_id, documents, generate_text

EDGE_CASE_TEXTS = [
    "",
    " ",
    "Hello,  world!\r\n\ttabs \n",
    "  leading and trailing  ",
    *(f"a{' ' * count}b" for count in range(12, 50)),
    "<s> </s> <unk> <0x41>",
    "日本語 한국어 🦜\U0010ffff \x00\x7f e\u0301 ﬁ ①",
    "aaaaaaaaaaaaaaaaaaaaaaa ======================= 1234567890",
]


def field(field_number, value):
    if isinstance(value, float):
        return bytes([field_number * 8 + 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def make_unigram_model(byte_fallback):
    """Build a unigram model protobuf with synthetic pieces and scores."""
    rng = random.Random(0)
    words = {"▁", *"abdegkmnoprstuv<>0x41", *generate_text(1, 60).split()}
    words |= {f"▁{word}" for word in generate_text(2, 60).split()}
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (word, -rng.uniform(2, 12), piece_model.NORMAL) for word in sorted(words)
    ]
    pieces += [("<sep>", 0.0, piece_model.USER_DEFINED)]
    entries = (
        field(1, p.encode()) + field(2, score) + field(3, kind)
        for p, score, kind in pieces
    )
    trainer_spec = field(3, piece_model.UNIGRAM) + field(35, int(byte_fallback))
    return (
        b"".join(field(1, entry) for entry in entries)
        + field(2, trainer_spec)
        + field(3, b"")
    )


@pytest.fixture(params=["bpe", "unigram", "unigram without bytes"])
def model_path(request, tmp_path):
    if request.param == "bpe":
        return queries.get_tokenizer_path(queries.PIECE_MODEL)
    (tmp_path / "hand.model").write_bytes(
        make_unigram_model(request.param == "unigram")
    )
    return str(tmp_path / "hand.model")


def test_encode_matches_sentencepiece(spark, model_path):
    rng = random.Random(3)
    noise = ["".join(rng.choices("ab  ken\n▁é=.", k=60)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a<sep>to <sep>",
        *noise,
        *(generate_text(seed, 50) for seed in range(50)),
    ]
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = collect_by_id(
        piece_codec.encode(documents(spark, texts), model_path, verify=True)
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].ids == reference.encode(text) and rows[doc_id].parity, repr(
            text
        )
        assert rows[doc_id].round_trip == (
            reference.decode(rows[doc_id].ids) == text
        ), repr(text)


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model_path):
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rng = random.Random(4)
    vocab_ids = range(min(reference.vocab_size(), 400))
    sequences = [
        *reference.encode(EDGE_CASE_TEXTS),
        *(rng.choices(vocab_ids, k=8) for _ in range(300)),
    ]
    df = runtime.create_small_dataframe(
        spark, list(enumerate(sequences)), "doc_id long, ids array<int>"
    )
    decoded = collect_by_id(piece_codec.decode(df, model_path))
    for doc_id, ids in enumerate(sequences):
        assert decoded[doc_id].text == reference.decode(ids), ids


def test_converts_character_map_and_flags_parity_mismatches(spark, tmp_path):
    normaliser = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    path = tmp_path / "mapping.model"
    path.write_bytes(
        make_unigram_model(byte_fallback=True) + normaliser.serialized_model_proto()
    )
    unnormalised = ["ｋｅｎ\u3000ﬁ ①", "\tto\n\nru\u00a0", "e\u0301"]
    texts = [*unnormalised, *EDGE_CASE_TEXTS, "ｅ\u0301\u0323", "\u1112\u1161\u11ab"]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    rows = collect_by_id(
        piece_codec.encode(documents(spark, texts), str(path), verify=True)
    )
    assert all(
        row.parity == (row.ids == expected[doc_id]) for doc_id, row in rows.items()
    )
    assert all(
        rows[doc_id].parity and not rows[doc_id].round_trip for doc_id in range(3)
    )


def test_round_trips_edge_case_rows_and_long_text(spark):
    path = queries.get_tokenizer_path(queries.PIECE_MODEL)
    texts = [None, "", "twice", "twice", generate_text(0, 300_000)]
    docs = support.with_conflicting_columns(documents(spark, texts, [0, None, 2, 2, 3]))
    rows = piece_codec.decode(
        piece_codec.encode(docs, path).drop("text"), path
    ).collect()
    support.assert_conflicting_columns_preserved(rows)
    assert sorted(row.text for row in rows) == sorted(text or "" for text in texts)
    assert piece_codec.encode(docs.limit(0), path).collect() == []


def test_decode_handles_null_and_out_of_range_ids(spark):
    df = runtime.create_small_dataframe(
        spark, [(None,), ([],), ([None, -1, 99_999],)], "ids array<long>"
    )
    decoded = piece_codec.decode(df, queries.get_tokenizer_path(queries.PIECE_MODEL))
    assert [row.text for row in decoded.collect()] == ["", "", " ⁇ " * 3]


def test_verification_detects_incorrect_conversion(spark, monkeypatch):
    monkeypatch.setattr(piece_model.PieceModel, "_merges", lambda model: [])
    path = queries.get_tokenizer_path(queries.PIECE_MODEL)
    (row,) = piece_codec.encode(
        documents(spark, ["hello there"]), path, verify=True
    ).collect()
    assert row.round_trip and not row.parity


def test_word_cache_reset_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(word_cache, "SLICE_BYTES", 500)
    monkeypatch.setattr(word_cache, "_MAX_BYTES", 4_000)
    path = queries.get_tokenizer_path(queries.PIECE_MODEL)
    texts = [generate_text(n, 40) for n in range(40)]
    rows = collect_by_id(
        piece_codec.encode(documents(spark, texts, partitions=1), path)
    )
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert [rows[doc_id].ids for doc_id in range(40)] == expected


@pytest.mark.parametrize(
    "content", [b"", b"not a model", make_unigram_model(True)[:-50]]
)
def test_rejects_invalid_model_files(content):
    with pytest.raises(ValueError):
        piece_model.PieceModel.parse(content)
