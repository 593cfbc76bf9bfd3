"""Remove boilerplate lines shared by many documents, such as menus, licences and disclaimers.

Most lines are unique, and for those only their Bloom filter bits are shuffled:

1. Compute the SHA-256 digests of each document's distinct lines.
2. Insert each digest into a seen-once Bloom filter or, if already present, into a seen-twice one.
   Both filters scale with the corpus and are merged per shard on the executors.
3. The seen-twice filter is sparse, so compact it before broadcasting it.
4. Shuffle only the candidate digests that pass the filter. Confirm them with exact counts, and
   select one document to keep each duplicate line.
5. Join the duplicate digests back to the other documents and drop the matching lines.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.llm import arrays, frames

# A digest sets one bit in each 16-bit lane of a single 64-bit filter word.
_LINES_PER_WORD = 4
_MAX_SHARD_WORDS = 1 << 21
_FILTER_WORD_DTYPE = np.dtype(
    [("place", np.int64), ("once", np.int64), ("twice", np.int64)]
)


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for identifying duplicate lines.

    Lines are compared by key: the line with ASCII whitespace trimmed and A-Z lowercased.

    Attributes:
        min_length: Minimum key length in code points. Lines with shorter keys are always kept.
        min_documents: Minimum number of documents that must contain a key for it to be a duplicate.
        keep: Whether the document with the first (smallest) or last id keeps a duplicate line.
    """

    min_length: int = 40
    min_documents: int = 5
    keep: Literal["first", "last"] = "first"

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.keep not in ("first", "last"):
            raise ValueError(
                "Expected min_documents >= 2, and 'first' or 'last' to keep."
            )


def drop_repeated_lines(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    max_filter_bytes: int = 128 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each text, and add ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n``. A null or empty text counts as one empty line and is unchanged; a
    text whose lines are all dropped becomes empty. Rows with the same id count as one document and
    are each rewritten. Rows with a null id are excluded from duplicate counts and left unchanged.
    Texts are never truncated.

    Only the seen-twice Bloom filter is broadcast. It uses two bytes per distinct repeated line, up
    to ``max_filter_bytes``. An undersized filter produces more false positives, which slows the job
    but does not affect the result.
    """
    digests, n_digests = runtime.materialize_with_count(
        _compute_line_digests(docs, rule, id_col, text_col)
    )
    candidates = runtime.materialize(
        find_candidate_duplicates(digests, n_digests, max_filter_bytes)
    )

    keep_agg = F.min if rule.keep == "first" else F.max
    duplicates, _ = frames.materialize_and_count(
        candidates.groupBy("digest")
        .agg(
            F.count_distinct("id").alias("n_documents"), keep_agg("id").alias("keeper")
        )
        .filter(F.col("n_documents") >= rule.min_documents)
        .drop("n_documents")
    )
    drop_digests_col = frames.unique_column_name(docs, "lost")
    drops_by_doc, _ = frames.materialize_and_count(
        frames.join_lookup_table(candidates, duplicates, "digest", "inner")
        .filter("id <> keeper")
        .groupBy(F.col("id").alias(id_col))
        .agg(F.collect_set("digest").alias(drop_digests_col))
    )
    return _drop_lines_by_digest(
        frames.join_by_id(docs, drops_by_doc, id_col), rule, text_col, drop_digests_col
    )


def _hash_lines(lines: pa.Array, min_length: int) -> list[bytes | None]:
    """Return the SHA-256 digest of each line's key, or None if the key is too short."""
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    keys = pc.if_else(pc.greater_equal(pc.utf8_length(keys), min_length), keys, None)
    keys = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [None if key is None else hashlib.sha256(key).digest() for key in keys]


def _compute_line_digests(
    docs: DataFrame, rule: LineDedupRule, id_col: str, text_col: str
) -> DataFrame:
    """Return an (``id``, ``digest``) row for each distinct line key in each document."""

    def hash_slices(slices: frames.Slices) -> Iterator[Sequence]:
        for (texts,) in slices:
            lines = pc.split_pattern(texts, "\n")
            digests = _hash_lines(lines.values, rule.min_length)
            bounds = pairwise(lines.offsets.to_pylist())
            yield [[sorted(set(digests[start:end]) - {None}) for start, end in bounds]]

    texts = docs.select(
        F.col(id_col).alias("id"), frames.sanitise_text(text_col).alias("text")
    )
    with_digests = frames.with_arrow_columns(
        texts.dropna(), [F.col("text")], hash_slices, "digests array<binary>"
    )
    return with_digests.select("id", F.explode("digests").alias("digest"))


def _compute_filter_probes(
    digests: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each digest's filter word index and bit mask. A lookup reads only that one word."""
    digest_parts = arrays.unpack_binary(digests, np.int64).reshape(-1, 4)
    lanes = np.ascontiguousarray(digest_parts[:, 1]).view(np.uint16)
    return digest_parts[:, 0] % n_words, (np.uint16(1) << lanes % 16).view(np.int64)


def _intersect_filter_words(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Intersect filter words, zeroing any result with an empty lane, as it can match no digest."""
    intersection = left & right
    return intersection * intersection.view(np.uint16).reshape(-1, 4).all(axis=1)


def _merge(words: np.ndarray) -> np.ndarray:
    """Merge filter words with the same index, marking digests found in two of them as seen twice."""
    words = words[np.argsort(words["place"])]
    run_starts = arrays.runs(words["place"])[:-1]
    merged = words[run_starts]
    merged["once"] = np.bitwise_or.reduceat(words["once"], run_starts)

    prefix_or, stride = words["once"].copy(), 1
    while (same_index := words["place"][stride:] == words["place"][:-stride]).any():
        prefix_or[stride:] |= prefix_or[:-stride] * same_index
        stride *= 2
    seen_before = np.roll(prefix_or, 1)
    seen_before[run_starts] = 0
    seen_twice = words["twice"] | _intersect_filter_words(words["once"], seen_before)
    merged["twice"] = np.bitwise_or.reduceat(seen_twice, run_starts)
    return merged


def _build_duplicate_filter(digests: DataFrame, n_words: int) -> DataFrame:
    """Build the seen-twice filter as the index (``place``) and ``bits`` of each non-zero word.

    Each task shuffles only the filter words it updated, grouped by shard.
    """
    words_per_shard = min(
        frames.tasks_for(n_words, runtime.parallelism(digests)), _MAX_SHARD_WORDS
    )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.zeros(len(batch), _FILTER_WORD_DTYPE)
            words["place"], words["once"] = _compute_filter_probes(
                batch["digest"], n_words
            )
            words = _merge(words)
            yield arrays.pack_by_bucket(words, words["place"] // words_per_shard)

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = np.zeros(words_per_shard, _FILTER_WORD_DTYPE)
        for (packed,) in arrays.slice_batches(
            (batch.select(["records"]) for batch in batches), 8 << 20
        ):
            words = _merge(arrays.unpack_binary(packed, _FILTER_WORD_DTYPE))
            local_indices = words["place"] % words_per_shard
            existing = shard[local_indices]
            words["twice"] |= existing["twice"] | _intersect_filter_words(
                words["once"], existing["once"]
            )
            words["once"] |= existing["once"]
            shard[local_indices] = words
        shard = shard[shard["twice"] != 0]
        yield pa.record_batch({"place": shard["place"], "bits": shard["twice"]})

    return (
        digests.select("digest")
        .mapInArrow(build_partial_filters, "bucket int, records binary")
        .groupBy("bucket")
        .applyInArrow(merge_shard, "place long, bits long")
    )


def _compact_filter(words: DataFrame, max_bytes: int) -> np.ndarray:
    """Compact a sparse filter into a dense array sized for its content, indexed modulo its length."""
    words, n_nonzero_words = frames.materialize_and_count(words)
    dense_filter = np.zeros(
        max(1, min(n_nonzero_words // _LINES_PER_WORD, max_bytes // 8)), np.int64
    )
    merged = words.groupBy(F.col("place") % len(dense_filter)).agg(F.bit_or("bits"))
    indices, bits = merged.toArrow().columns
    dense_filter[indices.to_numpy()] = bits.to_numpy()
    return dense_filter


def find_candidate_duplicates(
    digests: DataFrame, n_digests: int, max_filter_bytes: int
) -> DataFrame:
    """Return all rows whose ``digest`` occurs more than once, plus a few false positives.

    ``n_digests`` is the approximate row count, used to size the Bloom filter.
    """
    n_words = max(1, n_digests // _LINES_PER_WORD)
    dense_filter = _compact_filter(
        _build_duplicate_filter(digests, n_words), max_filter_bytes
    )
    broadcast_filter = digests.sparkSession.sparkContext.broadcast(dense_filter)

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, masks = _compute_filter_probes(batch["digest"], n_words)
            yield batch.filter(
                broadcast_filter.value[indices % len(broadcast_filter.value)] & masks
                == masks
            )

    return digests.mapInArrow(filter_candidates, digests.schema)


def _drop_lines_by_digest(
    docs: DataFrame, rule: LineDedupRule, text_col: str, drop_digests_col: str
) -> DataFrame:
    """Drop the lines whose digest is in ``drop_digests_col``. Unaffected texts stay in the JVM."""

    def drop_lines(slices: frames.Slices) -> Iterator[Sequence]:
        for texts, drop_digests in slices:
            lines = pc.split_pattern(texts, "\n")
            offsets = lines.offsets.to_numpy()
            drop_sets = [set(digests or ()) for digests in drop_digests.to_pylist()]
            row_digests = zip(
                arrays.offsets_to_row_indices(offsets).tolist(),
                _hash_lines(lines.values, rule.min_length),
            )
            keep_mask = np.array(
                [digest not in drop_sets[row] for row, digest in row_digests], bool
            )
            new_offsets = arrays.lengths_to_offsets(keep_mask)[offsets]
            cleaned_texts = pc.binary_join(
                arrays.to_list_array(lines.values.filter(keep_mask), new_offsets), "\n"
            )
            yield cleaned_texts, np.diff(offsets - new_offsets)

    text = frames.sanitise_text(text_col)
    has_drops = F.col(drop_digests_col).isNotNull()
    cleaned_col = frames.unique_column_name(docs, "shorter")
    inputs = [F.when(has_drops, text).otherwise(""), F.col(drop_digests_col)]
    n_line_breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    output_cols = {
        "n_lines": n_line_breaks.cast("long") + 1,
        text_col: F.when(has_drops, F.col(cleaned_col)).otherwise(F.col(text_col)),
    }
    rewritten = frames.with_arrow_columns(
        docs, inputs, drop_lines, f"{cleaned_col} string, n_dropped long"
    )
    return rewritten.withColumns(output_cols).drop(drop_digests_col, cleaned_col)
