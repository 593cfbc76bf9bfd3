"""Document-by-shingle incidence matrix of a corpus, pruned for near-duplicate detection.

One shuffle transposes the matrix, at little more than eight bytes per entry. Then:

- Columns of shingles that occur in only one document are dropped, as they add to no overlap.
- Shingles that occur in exactly the same documents are merged into one column, weighted by count.
- Rows of documents with too few shared shingles to meet the similarity threshold are dropped.

Shingles and columns are identified by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.llm import arrays, frames
from shelfspark.llm.arrays import IncidenceMatrix
from shelfspark.operators.kernels import splitmix64

_SLICE_BYTES = 4 << 20
_MAX_HOT_SHINGLES = 1_000_000
_HOT_SENTINEL = np.iinfo(np.uint32).max
_ENTRY_DTYPE = np.dtype(
    [
        ("id", np.int64),
        ("column", np.int64),
        ("frequency", np.uint32),
        ("weight", np.uint32),
    ]
)


def build_shingle_sets(texts: pa.Array, width: int) -> IncidenceMatrix:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    Texts are split on ASCII whitespace and only A-Z is lowercased. A non-blank text with fewer than
    ``width`` words yields a single shingle.
    """
    normalised = pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    words = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalised, ""), None, normalised)
    )
    n_words = np.diff(words.offsets.to_numpy())
    encoded_words = words.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    sequence = word_hashes[encoded_words.indices.to_numpy()]
    sequence = np.insert(sequence, np.repeat(np.cumsum(n_words), padding), 0)
    hashes = np.zeros(max(len(sequence) - width + 1, 0), np.uint64)
    for position in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += sequence[position : position + len(hashes)]

    counts = np.maximum(n_words + padding - width + 1, 0)
    hashes = hashes[
        arrays.concat_ranges(arrays.lengths_to_offsets(n_words + padding)[:-1], counts)
    ]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    run_starts = arrays.runs(hashes, arrays.offsets_to_row_indices(offsets))[:-1]
    return IncidenceMatrix(hashes[run_starts], np.searchsorted(run_starts, offsets))


class ShingleMatrix:
    """Shingle matrix of ``texts``, which has the columns ``text`` and a unique long ``id``.

    Attributes:
        documents: Each document's ``id``, shingle set ``size`` and set ``digest`` (null if empty).
        sets: Each distinct shingle set's ``digest``, ``size`` and minimum document ``id``.
    """

    def __init__(self, texts: DataFrame, width: int, entries_per_task: int) -> None:
        runtime.limit_arrow_batch_size(texts.sparkSession)
        self._texts = texts.select("text", "id")
        self._width = width
        self._census = runtime.materialize(self._describe_rows())
        self.documents = self._census.selectExpr(
            "id", "size", "if(size > 0, digest, NULL) digest"
        )
        by_set = self.documents.filter("digest IS NOT NULL").groupBy("digest", "size")
        self.sets, _ = frames.materialize_and_count(by_set.agg(F.min("id").alias("id")))
        self._n_entries = self._census.agg(F.sum("size")).first()[0] or 0
        self._n_buckets = max(
            frames.tasks_for(self._n_entries, entries_per_task),
            runtime.parallelism(texts),
        )

    def _describe_rows(self) -> DataFrame:
        """Compute each row's size and digest. A slice's first row lists its frequent shingles."""
        width = self._width

        def compute_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts, ids in arrays.slice_batches(batches, _SLICE_BYTES):
                matrix = build_shingle_sets(texts, width)
                bounds = pairwise(matrix.offsets.tolist())
                digests = [
                    xxhash.xxh3_128_digest(matrix.columns[a:b]) for a, b in bounds
                ]
                shingles = np.sort(matrix.columns.view(np.int64))
                offsets = arrays.runs(shingles)
                frequent_runs = np.flatnonzero(
                    np.diff(offsets) >= max(4, len(ids) // 100)
                )
                shingle_counts = {
                    "shingle": shingles[offsets[frequent_runs]],
                    "count": np.diff(offsets)[frequent_runs],
                }
                list_offsets = np.append(0, np.full(len(ids), len(frequent_runs)))
                recurring = arrays.to_list_array(
                    pa.record_batch(shingle_counts).to_struct_array(), list_offsets
                )
                yield pa.record_batch(
                    {
                        "id": ids,
                        "size": matrix.sizes,
                        "digest": digests,
                        "recurring": recurring,
                    }
                )

        recurring_ddl = "recurring array<struct<shingle long, count long>>"
        return self._texts.mapInArrow(
            compute_stats, f"id long, size long, digest binary, {recurring_ddl}"
        )

    def _hot_shingles(self) -> np.ndarray:
        """Return shingles that would skew a bucket. Missing one hurts balance, not correctness."""
        hot_shingles = (
            self._census.select(F.inline("recurring"))
            .groupBy("shingle")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") > self._n_entries / self._n_buckets / 16)
            .orderBy(F.desc("count"), "shingle")
            .limit(_MAX_HOT_SHINGLES)
        )
        return np.sort(hot_shingles.toArrow()["shingle"].to_numpy().view(np.uint64))

    def _by_bucket(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._n_buckets, "bucket").groupBy("bucket")

    def linkable_rows(self, threshold: Fraction) -> DataFrame:
        """Return one row per set that may meet ``threshold``: ``id``, ``size``, and its shared
        ``columns`` with their ``weights``, in ascending order of document frequency.

        ``prefix`` holds the leading columns for prefix filtering: any two matching sets share one.
        """
        width, n_buckets = self._width, self._n_buckets
        hot_broadcast = self._texts.sparkSession.sparkContext.broadcast(
            self._hot_shingles()
        )

        def partition_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts, ids in arrays.slice_batches(batches, _SLICE_BYTES):
                yield _partition_by_shingle(
                    build_shingle_sets(texts, width),
                    ids.to_numpy(),
                    hot_broadcast.value,
                    n_buckets,
                )

        def transpose(bucket: pa.Table) -> pa.Table:
            entries = _extract_shared_columns(bucket, hot_broadcast.value)
            return pa.table(
                arrays.pack_by_bucket(
                    entries, _hash_ids_to_buckets(entries["id"], n_buckets)
                )
            )

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                buckets = _hash_ids_to_buckets(batch["id"].to_numpy(), n_buckets)
                yield batch.append_column("bucket", pa.array(buckets, pa.int32()))

        def build_rows(sets: pa.Table, entries: pa.Table) -> pa.Table:
            return _build_candidate_rows(
                sets.sort_by("id"),
                arrays.unpack_binary(entries["records"], _ENTRY_DTYPE),
                threshold,
            )

        bucketed_shingles = self._texts.mapInArrow(
            partition_entries, "bucket int, shingles binary, ids binary, counts binary"
        )
        entries = self._by_bucket(bucketed_shingles).applyInArrow(
            transpose, "bucket int, records binary"
        )
        sets = self.sets.select("id", "size").mapInArrow(
            assign_buckets, "id long, size long, bucket int"
        )
        schema = "id long, size long, columns array<long>, weights array<long>, prefix array<long>"
        cogrouped = self._by_bucket(sets).cogroup(self._by_bucket(entries))
        return cogrouped.applyInArrow(build_rows, schema)


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values present in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values


def _hash_ids_to_buckets(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return (splitmix64(ids) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )


def _partition_by_shingle(
    matrix: IncidenceMatrix, ids: np.ndarray, hot_shingles: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition entries by shingle (by document id for hot shingles) into one row per bucket."""
    row_indices = arrays.offsets_to_row_indices(matrix.offsets)
    buckets = (matrix.columns >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    buckets = buckets.astype(np.min_scalar_type(n_buckets))
    is_hot = _isin_sorted(matrix.columns, hot_shingles)
    buckets[is_hot] = _hash_ids_to_buckets(ids, n_buckets)[row_indices[is_hot]]

    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    row_indices = row_indices[order]
    bucket_offsets = arrays.runs(buckets)
    doc_run_offsets = arrays.runs(buckets, row_indices)
    bucket_run_offsets = np.searchsorted(doc_run_offsets, bucket_offsets)
    return pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]].astype(np.int32),
            "shingles": arrays.pack_binary(matrix.columns[order], bucket_offsets),
            "ids": arrays.pack_binary(
                ids[row_indices[doc_run_offsets[:-1]]], bucket_run_offsets
            ),
            "counts": arrays.pack_binary(
                np.diff(doc_run_offsets).astype(np.int32), bucket_run_offsets
            ),
        }
    )


def _sum_weights(entries: np.ndarray) -> np.ndarray:
    """Sum weights by document and column, sorting each document's rarest columns first."""
    entries = entries[
        np.lexsort((entries["column"], entries["frequency"], entries["id"]))
    ]
    starts = arrays.runs(entries["id"], entries["column"])[:-1]
    merged = entries[starts]
    merged["weight"] = np.add.reduceat(entries["weight"], starts)
    return merged


def _extract_shared_columns(bucket: pa.Table, hot_shingles: np.ndarray) -> np.ndarray:
    """Return the entries of a bucket's shared columns. Non-hot columns are keyed by a hash of their
    document ids, so identical columns get the same key in every bucket."""
    shingles = arrays.unpack_binary(bucket["shingles"], np.uint64)
    counts = arrays.unpack_binary(bucket["counts"], np.int32)
    order = np.argsort(shingles)
    shingles = shingles[order]
    is_shared = shingles == np.roll(shingles, 1)
    is_shared |= np.roll(is_shared, -1) | _isin_sorted(shingles, hot_shingles)
    shingles = shingles[is_shared]
    ids = np.repeat(arrays.unpack_binary(bucket["ids"], np.int64), counts)[
        order[is_shared]
    ]

    offsets = arrays.runs(shingles)
    frequency = np.diff(offsets)
    is_hot = _isin_sorted(shingles, hot_shingles)
    column_keys = np.repeat(np.add.reduceat(splitmix64(ids), offsets[:-1]), frequency)

    entries = np.ones(len(ids), _ENTRY_DTYPE)
    entries["id"], entries["column"] = ids, np.where(
        is_hot, shingles, column_keys
    ).view(np.int64)
    entries["frequency"] = np.where(
        is_hot, _HOT_SENTINEL, np.repeat(frequency, frequency)
    )
    return _sum_weights(entries[entries["frequency"] > 1])


def _build_candidate_rows(
    sets: pa.Table, entries: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Group the entries of ``sets`` into rows, dropping rows that cannot meet ``threshold``."""
    ids = sets["id"].to_numpy()
    entries = _sum_weights(entries[_isin_sorted(entries["id"], ids)])
    offsets = np.append(np.searchsorted(entries["id"], ids), len(entries))
    row_indices = arrays.offsets_to_row_indices(offsets)

    # Prefix filter: the weight from two sets' first shared column on must cover the needed overlap.
    cumulative_weights = arrays.lengths_to_offsets(entries["weight"])
    remaining_weights = (
        cumulative_weights[offsets[1:]][row_indices] - cumulative_weights[:-1]
    )
    sizes = sets["size"].to_numpy()
    in_prefix = (
        remaining_weights * threshold.denominator
        >= sizes[row_indices] * threshold.numerator
    )
    prefix_offsets = arrays.lengths_to_offsets(in_prefix)[offsets]
    rows = {
        "id": ids,
        "size": sizes,
        "columns": arrays.to_list_array(entries["column"], offsets),
        "weights": arrays.to_list_array(entries["weight"].astype(np.int64), offsets),
        "prefix": arrays.to_list_array(entries["column"][in_prefix], prefix_offsets),
    }
    return pa.table(rows).filter(np.diff(prefix_offsets) > 0)
