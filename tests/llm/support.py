"""Test data builders and pure-Python reference implementations of the corpus operators."""

import random
import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from shelfspark import runtime

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id digest result lost shorter item step size tie rank block vector group derived pieces left "
    "count salt input_0 a.b"
).split()

SYLLABLES = ("ba", "ken", "to", "ru", "mes", "po", "da", "nev", "su", "gor")


def documents(spark, texts, ids=None, partitions=3):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return runtime.create_small_dataframe(
        spark, rows, "doc_id long, text string"
    ).repartition(partitions)


def make_embeddings_df(spark, rows, element_type="double"):
    schema = f"vec_id long, embedding array<{element_type}>, label int"
    return runtime.create_small_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def brute_force_components(ids, edges):
    component = {node: node for node in ids}
    while any(component[a] != component[b] for a, b in edges):
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    return component


def shingles(text, width=5):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_pairs(sets, threshold_pct=80):
    return [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def validate_and_count_sequences(chunks, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    end_offsets = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == end_offsets[chunk["sequence_id"]]
        end_offsets[chunk["sequence_id"]] += chunk["length"]
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


def pattern_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment = f"""({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", re.compile(assignment, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
