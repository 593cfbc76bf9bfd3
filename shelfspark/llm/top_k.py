"""Exact top-k search by inner product, for query sets that grow with the data.

Queries are hash-partitioned into blocks and candidates into shards. Each block-shard pair is one
task, which runs a tiled matrix multiplication and keeps only the top k per query. The partial
results are then merged by tree reduction. The full score matrix is never materialized as rows, and
nothing is broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfspark import runtime
from shelfspark.llm import arrays, frames

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_bytes: int = 32 << 20,
    fan_in: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, candidate id and ``score``.

    Ids are integers, and ties are broken by ascending id. ``exclude_self`` skips the candidate with
    the same id as the query. Integer vectors give exact long scores, clamped to the long range;
    other vectors give double scores. Normalise vectors to unit length to rank by cosine similarity.

    Only vectors of the same dimension are compared. Rows are dropped if their id is null, or their
    vector is null, empty or contains a null or non-finite component. Rows are deduplicated by id,
    keeping the maximum vector. The result is empty if there are no queries or no candidates.

    Each task holds about ``block_bytes`` per side, and a merge combines ``fan_in`` lists per query.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("Expected k >= 1 and fan_in >= 2.")
    vector_types = [
        df.select(vector_col).schema[0].dataType for df in (queries, candidates)
    ]
    kind = (
        "long"
        if all(isinstance(dtype.elementType, IntegralType) for dtype in vector_types)
        else "double"
    )
    query_df, n_blocks = _prepare_vectors(
        queries, id_col, vector_col, kind, block_bytes
    )
    candidate_df, n_shards = _prepare_vectors(
        candidates, id_col, vector_col, kind, block_bytes
    )
    n_shards = max(n_shards, math.ceil(runtime.parallelism(candidate_df) / n_blocks))

    def hash_to_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")

    def replicate_to_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def group_by_block_shard(
        df: DataFrame, block: Column, shard: Column
    ) -> GroupedData:
        keyed_df = df.withColumn("block", block).withColumn("shard", shard)
        keyed_df = keyed_df.withColumn(
            "meeting", F.col("block") * n_shards + F.col("shard")
        )
        return keyed_df.repartitionById(n_blocks * n_shards, "meeting").groupBy(
            "meeting"
        )

    def find_shard_top_k(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("id"), k, exclude_self)

    top_k_df = (
        group_by_block_shard(
            query_df, hash_to_bucket(n_blocks), replicate_to_buckets(n_shards)
        )
        .cogroup(
            group_by_block_shard(
                candidate_df, replicate_to_buckets(n_blocks), hash_to_bucket(n_shards)
            )
        )
        .applyInArrow(
            find_shard_top_k,
            f"query_id long, shard int, best array<struct<cost {kind}, id long>>",
        )
    )
    while n_shards > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        parent_shard = F.expr(f"shard DIV {fan_in}").alias("shard")
        top_k_df = top_k_df.groupBy("query_id", parent_shard).agg(merged.alias("best"))
        n_shards = math.ceil(n_shards / fan_in)
    return top_k_df.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias(id_col),
        (0 - F.col("col.cost")).alias("score"),
    )


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, kind: str, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated ``id`` and ``vector`` rows and the number of blocks needed."""
    vector = F.col(vector_col).cast(f"array<{kind}>").alias("vector")
    valid_df = df.select(F.col(id_col).cast("long").alias("id"), vector)
    valid_df = valid_df.dropna().filter(frames.is_finite_vector(F.col("vector")))
    n_components = valid_df.agg(F.sum(F.size("vector"))).first()[0] or 0
    return frames.deduplicate_by_id(valid_df), frames.tasks_for(
        8 * n_components, block_bytes
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top-k candidates in a shard sorted by id. A cost is a negated score."""
    entry_type = pa.struct({"cost": block["vector"].type.value_type, "id": pa.int64()})
    schema = pa.schema(
        {"query_id": pa.int64(), "shard": pa.int32(), "best": pa.list_(entry_type)}
    )
    batches = []
    for queries, candidates in _group_by_dimension(block, shard):
        candidate_ids = candidates["id"].to_numpy()
        vectors = arrays.to_dense_matrix(candidates["vector"])
        for tile in queries.combine_chunks().to_batches(_TILE_QUERIES):
            query_ids = tile["id"].to_numpy()
            rows, cols, costs = _find_top_k(
                arrays.to_dense_matrix(tile["vector"]), vectors, k + exclude_self
            )
            selection = (
                candidate_ids[cols] != query_ids[rows] if exclude_self else slice(None)
            )
            rows, cols, costs = _take_top_k_per_row(
                rows[selection], cols[selection], costs[selection], k
            )
            top_k = pa.StructArray.from_arrays(
                [costs, candidate_ids[cols]], type=entry_type
            )
            offsets = np.searchsorted(rows, np.arange(len(tile) + 1))
            shard_ids = pa.repeat(shard["shard"][0], len(tile))
            batches.append(
                pa.record_batch(
                    [query_ids, shard_ids, arrays.to_list_array(top_k, offsets)], schema
                )
            )
    return pa.Table.from_batches(batches, schema)


def _group_by_dimension(*tables: pa.Table) -> Iterator[list[pa.Table]]:
    """Yield both tables filtered to each vector dimension they have in common."""
    dims = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    for dim in np.intersect1d(*dims):
        yield [
            table.filter(table_dims == dim) for table, table_dims in zip(tables, dims)
        ]


def _compute_costs(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return negated inner products. Integer inputs use BLAS when every sum is exact in float64."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64, copy=False)
    if queries.dtype.kind == "f":
        return np.nan_to_num(-left @ right.T, copy=False, nan=np.inf)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max() < 2.0**53:
        return -left @ right.T
    int64_max = np.iinfo(np.int64).max
    return np.clip(
        -queries.astype(object) @ vectors.astype(object).T, -int64_max, int64_max
    )


def _find_top_k(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, candidate index and cost for each query's ``k`` lowest costs."""
    top_k = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, vectors.dtype))
    for start in range(0, len(vectors), _TILE_CANDIDATES):
        costs = _compute_costs(queries, vectors[start : start + _TILE_CANDIDATES])
        costs = costs.astype(vectors.dtype, copy=False)
        if start >= k:
            # Every query already has k results, and ties are broken in favour of earlier ones.
            mask = costs < top_k[2][k - 1 :: k, None]
        else:
            kth = min(k, costs.shape[1]) - 1
            mask = costs <= np.partition(costs, kth, axis=1)[:, kth, None]
        rows, cols = np.nonzero(mask)
        merged = map(
            np.concatenate, zip(top_k, (rows, cols + start, costs[rows, cols]))
        )
        top_k = _take_top_k_per_row(*merged, k)
    return top_k


def _take_top_k_per_row(
    rows: np.ndarray, cols: np.ndarray, costs: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((cols, costs, rows))
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[order], cols[order], costs[order]
