"""Test chunking against the tokenizer and packing efficiency against sequential best fit."""

import bisect
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from shelfspark import runtime
from shelfspark.llm import frames, packing, queries
from tests.llm import support
from tests.llm.support import documents, validate_and_count_sequences, generate_text
from tests.support.compare import assert_rows_equal, collect_tuples


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def items(spark, lengths):
    return runtime.create_small_dataframe(
        spark, list(enumerate(lengths)), "doc_id long, length long"
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_chunks_match_token_ids_of_full_text(spark, by_word):
    parts = [
        "it's",
        "We'LL",
        " ",
        "  ",
        "\n",
        "\u00a0",
        "e\u0301",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
    ]
    parts += [
        "<|endoftext|>",
        "!!",
        ",",
        ".",
        "=\u0338",
        "'",
        "日本",
        "\x1c",
        "a",
        "12",
    ]
    rng = random.Random(0)
    texts = [None, "", " ", "a " * 15, "a " * 16, generate_text(0, 30_000)]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), 16)):
            chunk = ids[start : start + 16]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, chunk_index, start, len(chunk), checksum, chunk))
    docs = support.with_conflicting_columns(documents(spark, texts))
    assert_rows_equal(packing.tokenize_and_chunk(docs, path, 16, 1, by_word), expected)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(512, int(rng.lognormvariate(4.5, 1)) + 1),
        lambda rng: rng.choice([175, 175, rng.randint(1, 512)]),
        lambda rng: rng.randint(1, 6),
    ],
    ids=["skewed", "one common length", "tiny"],
)
def test_packing_is_within_one_percent_of_sequential_best_fit(spark, draw):
    rng = random.Random(0)
    lengths = [draw(rng) for _ in range(3_000)]
    packed = packing.pack_sequences(items(spark, lengths), 512).collect()
    assert sorted((row.doc_id, row.length) for row in packed) == list(
        enumerate(lengths)
    )
    assert validate_and_count_sequences(packed, 512) <= 1.01 * sequential_best_fit(
        lengths, 512
    )


def test_best_fit_is_independent_of_range_partitioning(spark, monkeypatch):
    lengths = [60, 70, 80, 20, 30, 40] * 5
    single_range_rows = packing.pack_sequences(items(spark, lengths), 100).collect()
    assert validate_and_count_sequences(single_range_rows, 100) == 15
    monkeypatch.setattr(frames, "tasks_for", lambda count: 7)
    multi_range_df = packing.pack_sequences(items(spark, lengths).repartition(4), 100)
    assert_rows_equal(multi_range_df, list(map(tuple, single_range_rows)))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    chunks = [(1, 5), (1, 5), (None, 10), (2, None), (3, 0), (4, 11)]
    chunks = runtime.create_small_dataframe(spark, chunks, "doc_id long, length int")
    chunks = support.with_conflicting_columns(chunks)
    packed = packing.pack_sequences(
        chunks.withColumn("Offset", chunks["doc_id"]), 10
    ).collect()
    support.assert_conflicting_columns_preserved(packed)
    assert sorted(row.doc_id for row in packed if row.sequence_id is None) == [2, 3, 4]
    assert (
        validate_and_count_sequences(
            [row for row in packed if row.sequence_id is not None], 10
        )
        == 2
    )
    assert (
        len(packed) == 6 and packing.pack_sequences(chunks.limit(0), 10).collect() == []
    )


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    docs = documents(spark, [generate_text(seed, seed) for seed in range(8)])
    chunks = packing.tokenize_and_chunk(
        docs, queries.get_tokenizer_path(queries.WORD_TOKENIZER), 12, 1
    )
    packed = packing.pack_sequences(chunks, 12)
    sequences = dict(
        collect_tuples(packing.assemble_sequences(packed), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_tuples(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][offset : offset + len(ids)] == ids
