"""Test that line deduplication matches exact counting regardless of Bloom filter size."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import frames, line_dedup
from shelfspark.llm.line_dedup import LineDedupRule, drop_repeated_lines
from tests.llm import support
from tests.llm.support import collect_by_id, documents, generate_text
from tests.support.compare import assert_rows_equal

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
NOTICE = "All rights reserved by the authors of this page."


def brute_force_line_dedup(texts, rule):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalise(line)]
        is_duplicate = (
            len(normalise(line)) >= rule.min_length
            and len(doc_ids) >= rule.min_documents
        )
        return not is_duplicate or doc_id == (min if rule.keep == "first" else max)(
            doc_ids
        )

    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize(
    "rule, filter_bytes, broadcast_bytes",
    [
        (LineDedupRule(10, 3, "first"), 1 << 20, 1 << 20),
        (LineDedupRule(12, 2, "last"), 8, 0),
    ],
)
def test_matches_brute_force(spark, monkeypatch, rule, filter_bytes, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng = random.Random(1)
    pool = [generate_text(seed, 1 + seed % 4) for seed in range(300)] + [
        "",
        "é" * 9,
        "É" * 12,
    ] * 5
    templates = ("{}", " {}\r", "\t{}\x0b", "\u00a0{}")
    lines = [rng.choice(templates).format(rng.choice(pool)) for _ in range(900)]
    lines = [line.upper() if rng.random() < 0.2 else line for line in lines]
    texts = [
        "\n".join([*lines[start : start + 6], NOTICE]) for start in range(0, 900, 6)
    ]
    actual = drop_repeated_lines(documents(spark, texts), rule, filter_bytes)
    assert_rows_equal(
        actual.select(*COLUMNS), list(brute_force_line_dedup(texts, rule))
    )


def collect_duplicate_candidates(ids_df, n_rows, filter_bytes):
    digests = ids_df.withColumn(
        "digest", F.unhex(F.sha2(F.col("id").cast("string"), 256))
    )
    return [
        row.id
        for row in line_dedup.find_candidate_duplicates(
            digests, n_rows, filter_bytes
        ).collect()
    ]


@pytest.mark.parametrize("filter_bytes", [400_000, 4_000])
def test_bloom_filters_have_no_false_negatives_and_few_false_positives(
    spark, filter_bytes
):
    """The broadcast filter only needs to fit the duplicates, so 1/6 bit per line suffices here."""
    ids_df = spark.range(0, 200_000, 1, 5).union(spark.range(0, 1_000, 1, 2))
    candidates = collect_duplicate_candidates(ids_df, 201_000, filter_bytes)
    assert (
        sum(line_id < 1_000 for line_id in candidates) == 2_000
        and len(candidates) < 4_000
    )


def test_finds_duplicates_across_arrow_batches_within_a_shard(spark):
    ids_df = spark.range(0, 5_000, 1, 5).union(spark.range(0, 5_000, 10, 3))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        candidates = collect_duplicate_candidates(ids_df, 5_500, 1 << 20)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (
        sum(line_id % 10 == 0 for line_id in candidates) == 1_000
        and len(candidates) < 1_200
    )


def test_bloom_filters_sized_for_a_trillion_lines_stay_sharded(spark):
    ids_df = spark.range(0, 30, 1, 2).union(spark.range(3))
    assert sorted(collect_duplicate_candidates(ids_df, 10**12, 1 << 20)) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        None,
        "",
        f"{NOTICE}\n{NOTICE}",
        NOTICE,
        NOTICE,
        NOTICE,
        "x" * 50,
        "x" * 50,
    ]
    docs = support.with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 3, None, 5, 5])
    )
    rows = drop_repeated_lines(docs, LineDedupRule(min_documents=2)).collect()
    support.assert_conflicting_columns_preserved(rows)
    expected = [
        (0, None, 1, 0),
        (1, "", 1, 0),
        (2, texts[2], 2, 0),
        (None, NOTICE, 1, 0),
    ]
    expected += [(3, "", 1, 1), (5, "x" * 50, 1, 0)] * 2
    assert_rows_equal([tuple(row[name] for name in COLUMNS) for row in rows], expected)


def test_drops_duplicate_line_at_end_of_long_text(spark):
    body = "\n".join(f"{NOTICE} {i}" for i in range(50_000))
    docs = documents(spark, [NOTICE, f"{body}\n{NOTICE}"])
    assert (
        collect_by_id(drop_repeated_lines(docs, LineDedupRule(min_documents=2)))[1].text
        == body
    )


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        LineDedupRule(min_documents=1)
