"""Count co-occurrences on very long receipts without enumerating each receipt's pairs.

The public functions take two DataFrames: ``owners`` has ``transaction_uid`` and ``owner``, and
``partners`` has ``transaction_uid`` and ``partner``. An owner can be a product or an itemset.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions.formulas import with_expr_columns, named_exprs
from shelfspark.operators import kernels
from shelfspark.operators.lookups import join_lookup

RECEIPT_KEY = "transaction_uid"

_TILE_SIZE = 1_024
_RECEIPT_BATCH_SIZE = 512
_PAIR_COUNTS_SCHEMA = "owner_bucket INT, partner_bucket INT, owner_slot INT, partner_slot INT, n_receipts LONG"


def find_common_receipts(
    pairs: DataFrame, owners: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return each (``owner``, ``partner``) row of ``pairs`` once per receipt that contains both."""
    return pairs.join(owners, "owner").join(
        partners, [RECEIPT_KEY, "partner"], "left_semi"
    )


def find_frequent_pairs(
    owners: DataFrame,
    partners: DataFrame,
    min_receipts: int = 1,
    best: int | None = None,
) -> DataFrame:
    """Return ``owner``, ``partner`` and ``n_receipts`` for pairs that meet ``min_receipts``.

    If ``best`` is set, keep only that many top pairs per owner in each tile, ranked by receipt
    count with ties going to the smaller partner. The result still includes each owner's overall
    top ``best`` pairs.

    Owners and partners are hashed into buckets, and each pair of buckets is one tile of the
    co-occurrence matrix. Each receipt is split across the tiles it overlaps to balance the load.
    """

    def count_tile_pairs(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = _count_tile_cooccurrences(batches)
        mask = counts >= min_receipts
        if best and counts.shape[1] > best:
            rank_scores = counts * counts.shape[1] - np.arange(counts.shape[1])
            mask &= (
                rank_scores >= np.partition(rank_scores, -best, axis=1)[:, -best, None]
            )
        row_indices, col_indices = np.nonzero(mask)
        buckets = [pa.repeat(bucket, len(row_indices)) for bucket in key]
        columns = [
            *buckets,
            row_indices.astype(np.int32),
            col_indices.astype(np.int32),
            counts[mask],
        ]
        yield pa.record_batch(
            columns, [*tile_keys, "owner_slot", "partner_slot", "n_receipts"]
        )

    tile_keys = ["owner_bucket", "partner_bucket"]
    tiles, owner_slots, partner_slots = partition_into_tiles(owners, partners)
    return (
        tiles.groupBy(*tile_keys)
        .applyInArrow(count_tile_pairs, _PAIR_COUNTS_SCHEMA)
        .join(owner_slots, ["owner_bucket", "owner_slot"])
        .join(partner_slots, ["partner_bucket", "partner_slot"])
        .select("owner", "partner", "n_receipts")
    )


def partition_into_tiles(
    owners: DataFrame, partners: DataFrame
) -> tuple[DataFrame, ...]:
    """Return one row per receipt and tile, plus bucket and slot lookups for owners and partners."""
    (owner_slots, n_owner_buckets), (partner_slots, n_partner_buckets) = (
        runtime.run_concurrently(
            owners.sparkSession,
            lambda: _assign_bucket_slots(owners, "owner"),
            lambda: _assign_bucket_slots(partners, "partner"),
        )
    )
    bucketed_partners = runtime.materialize(
        _by_bucket(partners, partner_slots, "partner")
    )
    buckets_by_receipt = bucketed_partners.groupBy(RECEIPT_KEY).agg(
        *named_exprs(touched="collect_list(partner_bucket)")
    )
    tiles = (
        join_lookup(
            _by_bucket(owners, owner_slots, "owner"),
            buckets_by_receipt,
            [RECEIPT_KEY],
            "inner",
        )
        .selectExpr("* EXCEPT (touched)", "explode(touched) AS partner_bucket")
        .join(bucketed_partners, [RECEIPT_KEY, "partner_bucket"])
    )
    # Set the partition count explicitly: AQE sees the small data size but not the compute cost.
    n_partitions = min(
        n_owner_buckets * n_partner_buckets, 4 * runtime.parallelism(owners)
    )
    tiles = tiles.drop(RECEIPT_KEY).repartition(
        n_partitions, "owner_bucket", "partner_bucket"
    )
    return tiles, owner_slots, partner_slots


def _assign_bucket_slots(receipt_items: DataFrame, side: str) -> tuple[DataFrame, int]:
    """Return each owner's or partner's bucket and slot (its sorted index), and the bucket count."""
    distinct_items, n_items = runtime.materialize_with_count(
        receipt_items.select(side).distinct()
    )
    n_buckets = max(
        math.ceil(n_items / _TILE_SIZE),
        math.isqrt(2 * runtime.parallelism(receipt_items)),
        2,
    )
    partition_clause = f"PARTITION BY {side}_bucket"
    slots = with_expr_columns(
        distinct_items.withColumn(
            f"{side}_bucket", F.pmod(F.hash(side), F.lit(n_buckets))
        ),
        **{
            f"{side}_slot": f"row_number() OVER ({partition_clause} ORDER BY {side}) - 1",
            f"n_{side}s": f"count(*) OVER ({partition_clause})",
        },
    )
    return runtime.materialize(slots), n_buckets


def _by_bucket(receipt_items: DataFrame, slots: DataFrame, side: str) -> DataFrame:
    items_with_slots = join_lookup(receipt_items, slots, [side], "inner")
    grouped = items_with_slots.groupBy(RECEIPT_KEY, f"{side}_bucket", f"n_{side}s")
    return grouped.agg(F.collect_list(f"{side}_slot").alias(f"{side}s"))


def _count_tile_cooccurrences(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Count the receipts shared by each pair of slots by multiplying binary incidence matrices."""

    def build_incidence_matrix(receipts: pa.RecordBatch, side: str) -> np.ndarray:
        lengths = pc.list_value_length(receipts[side]).to_numpy()
        matrix = np.zeros((len(receipts), receipts[f"n_{side}"][0].as_py()), np.float32)
        matrix[
            np.repeat(np.arange(len(receipts)), lengths),
            receipts[side].flatten().to_numpy(),
        ] = 1
        return matrix

    counts = 0
    for batch in batches:
        for row_slice in kernels.iter_slices(len(batch), _RECEIPT_BATCH_SIZE):
            partial_counts = build_incidence_matrix(
                batch[row_slice], "owners"
            ).T @ build_incidence_matrix(batch[row_slice], "partners")
            counts = counts + partial_counts.astype(np.int64)
    return counts
