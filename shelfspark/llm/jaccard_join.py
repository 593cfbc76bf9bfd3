"""Exact near-duplicate detection for documents by Jaccard similarity of word shingles.

Pairwise overlaps are the product of the document incidence matrix with its transpose. The reduced
matrix from ``shingle_matrix`` is partitioned into blocks of similar rows, and each block pair is a
tile of that product. Prefix filtering computes a tile only if its blocks share a prefix column, and
only for the rows that contain one. Pairs below the minimum overlap required for their sizes are
discarded within the task.

Both operators require integer ids and process texts of any length without truncation. Texts that
are null or contain no words have no shingles and never match. Rows with a null id are dropped, and
duplicate ids are resolved by keeping the text that sorts last.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.llm import arrays, frames
from shelfspark.llm.components import connected_components, build_spanning_edges
from shelfspark.llm.shingle_matrix import ShingleMatrix
from shelfspark.operators.ranking import with_running_totals

_ENTRIES_PER_ROW = 256


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity and partitioning settings. Only ``shingle_words`` and ``threshold`` affect results.

    Attributes:
        shingle_words: The number of words in a shingle.
        threshold: The minimum Jaccard similarity for two documents to match.
        block_rows: The maximum number of rows per block; blocks of long rows have fewer.
        entries_per_task: The approximate number of shingles each task transposes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_rows: int = 1024
    entries_per_task: int = 1_500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        if min(self.shingle_words, self.block_rows, self.entries_per_task) < 1:
            raise ValueError(
                "Shingles, blocks and tasks must have a size of at least 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similar_pairs(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from documents to sets.

    Pairs have ``left`` < ``right``, ``overlap`` and ``jaccard``. A set is identified by its smallest
    document id. The mapping has each document's id, ``n_shingles`` and that ``representative`` id.
    """
    matrix, candidates = _build_candidate_matrix(docs, settings, id_col, text_col)
    blocks = _assign_blocks(candidates, _similarity_sort_keys(), settings)
    postings = _build_postings(blocks)
    pairs = _multiply(
        blocks, _find_candidate_blocks(postings, postings), settings, spanning=False
    )
    representatives = matrix.sets.selectExpr("digest", "id AS representative")
    return pairs, _map_to_documents(matrix, representatives, "representative", id_col)


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id`` (its component's smallest id).

    To avoid quadratic cost on large near-duplicate groups, each block is first compared only with
    itself and the next block for each prefix column, which is enough to connect such a group. The
    remaining tiles are computed only where they could still merge different components.
    """
    matrix, candidates = _build_candidate_matrix(docs, settings, id_col, text_col)
    blocks = _assign_blocks(candidates, _similarity_sort_keys(), settings)
    postings = _build_postings(blocks)
    next_block = F.lead("block").over(Window.partitionBy("column").orderBy("block"))
    adjacent_pairs = postings.withColumn("partner", next_block).dropna()
    components = connected_components(
        _multiply(blocks, adjacent_pairs, settings, spanning=True)
    )

    # Adjacent pairs already cover every column that occurs in at most two blocks.
    frequent_columns = (
        postings.groupBy("column").count().filter("count > 2").select("column")
    )
    frequent_columns, n_frequent_columns = frames.materialize_and_count(
        frequent_columns
    )
    if n_frequent_columns:
        remaining_edges = _find_cross_component_edges(
            blocks, components, frequent_columns, settings
        )
        components = connected_components(remaining_edges.union(components))

    labelled_sets = matrix.sets.join(components, "id", "left")
    component_ids = labelled_sets.selectExpr(
        "digest", "coalesce(component_id, id) AS component_id"
    )
    return _map_to_documents(
        matrix, frames.materialize_and_count(component_ids)[0], "component_id", id_col
    )


def _build_candidate_matrix(
    docs: DataFrame, settings: JaccardSettings, id_col: str, text_col: str
) -> tuple[ShingleMatrix, DataFrame]:
    texts = docs.select(
        F.col(id_col).cast("long"), frames.sanitise_text(text_col)
    ).toDF("id", "text")
    texts = frames.deduplicate_by_id(texts.dropna())
    matrix = ShingleMatrix(texts, settings.shingle_words, settings.entries_per_task)
    return matrix, runtime.materialize(matrix.linkable_rows(settings.ratio))


def _map_to_documents(
    matrix: ShingleMatrix, lookup_df: DataFrame, name: str, id_col: str
) -> DataFrame:
    joined = frames.join_lookup_table(matrix.documents, lookup_df, "digest")
    return joined.select("id", "size", F.coalesce(name, "id")).toDF(
        id_col, "n_shingles", name
    )


def _similarity_sort_keys() -> list[Column]:
    """Return sort keys that cluster near-duplicates: highest-weight column, then last prefix column."""
    max_weight_column = F.array_max(F.arrays_zip("weights", "columns"))["columns"]
    return [max_weight_column, F.element_at("prefix", -1)]


def _assign_blocks(
    df: DataFrame, sort_keys: list[Column], settings: JaccardSettings
) -> DataFrame:
    """Assign ``block`` ids in ``sort_keys`` order, limiting the rows and entries per block."""
    weighted = df.withColumn(
        "load", F.greatest(F.size("columns"), F.lit(_ENTRIES_PER_ROW))
    )
    block_id = F.expr(
        f"(running_load - 1) DIV {settings.block_rows * _ENTRIES_PER_ROW}"
    )
    running_totals = with_running_totals(weighted, ["load"], [*sort_keys, "id"], [])
    return runtime.materialize(
        running_totals.select(*df.columns, block_id.alias("block"))
    )


def _build_postings(blocks: DataFrame) -> DataFrame:
    """Build an inverted index of distinct (``block``, prefix ``column``) pairs."""
    return frames.materialize_and_count(
        blocks.select("block", F.explode("prefix").alias("column")).distinct()
    )[0]


def _find_candidate_blocks(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each probe ``block`` with every other block (``partner``) that shares its ``column``."""
    partners = postings.withColumnRenamed("block", "partner")
    return probes.join(partners, "column").filter("block <> partner")


def _find_cross_component_edges(
    blocks: DataFrame,
    components: DataFrame,
    columns: DataFrame,
    settings: JaccardSettings,
) -> DataFrame:
    """Find edges via ``columns``, probing from rows outside each column's most frequent component."""
    labelled = blocks.drop("block").join(components, "id", "left")
    labelled = labelled.withColumn("component_id", F.coalesce("component_id", "id"))
    component_blocks = _assign_blocks(labelled, [F.col("component_id")], settings)
    postings, _ = frames.materialize_and_count(
        component_blocks.select(
            "block", "component_id", F.explode("prefix").alias("column")
        )
        .groupBy("column", "block", "component_id")
        .count()
        .join(columns, "column", "left_semi")
    )
    dominant_components = (
        postings.groupBy("column", "component_id")
        .agg(F.sum("count").alias("count"))
        .groupBy("column")
        .agg(F.expr("max(struct(count, component_id)).component_id AS component_id"))
    )
    probes = postings.join(dominant_components, ["column", "component_id"], "left_anti")
    join_sides = (
        side.select("block", "column").distinct() for side in (probes, postings)
    )
    return _multiply(
        component_blocks, _find_candidate_blocks(*join_sides), settings, spanning=True
    )


def _multiply(
    blocks: DataFrame, meetings: DataFrame, settings: JaccardSettings, spanning: bool
) -> DataFrame:
    """Compute edges for the diagonal tiles and the candidate block pairs in ``meetings``.

    With ``spanning``, each tile emits at most one edge per row, enough to preserve connectivity.
    """
    symmetric_pairs_expr = "inline(array(struct(block, partner), struct(partner AS block, block AS partner)))"
    shared_columns = meetings.selectExpr("column", symmetric_pairs_expr).groupBy(
        "block", "partner"
    )
    shared_columns = shared_columns.agg(F.collect_set("column").alias("wanted"))
    candidates = blocks.join(shared_columns, "block").filter(
        F.arrays_overlap("prefix", "wanted")
    )
    tiles = candidates.drop("wanted").unionByName(
        blocks.withColumn("partner", F.col("block"))
    )
    ratio = settings.ratio

    def process_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_edges(tile.sort_by("id"), ratio, spanning)

    schema = "left long, right long" + (
        "" if spanning else ", overlap long, jaccard double"
    )
    tile_keys = ("least(block, partner) AS low", "greatest(block, partner) AS high")
    tiles = tiles.selectExpr("id", "size", "columns", "weights", "block", *tile_keys)
    return tiles.groupBy("low", "high").applyInArrow(process_tile, schema)


def _compute_tile_edges(tile: pa.Table, ratio: Fraction, spanning: bool) -> pa.Table:
    ids, sizes, block_ids = (tile[name].to_numpy() for name in ("id", "size", "block"))
    low_rows, high_rows = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    matrices = [
        arrays.IncidenceMatrix(*arrays.flatten(tile["columns"].take(rows)))
        for rows in (low_rows, high_rows)
    ]
    overlap = arrays.compute_overlaps(
        *matrices, arrays.flatten(tile["weights"].take(low_rows))[0]
    )

    # overlap / (a + b - overlap) >= ratio, solved for the overlap.
    bound = ratio.numerator * np.add.outer(sizes[low_rows], sizes[high_rows])
    is_match = overlap * (ratio.numerator + ratio.denominator) >= bound
    if tile["low"][0] == tile["high"][0]:
        is_match = np.triu(is_match, 1)
    low_indices, high_indices = np.nonzero(is_match)
    left = low_rows[low_indices]
    right = high_rows[high_indices]
    if spanning:
        left, right = build_spanning_edges(left, right, len(ids))
        return pa.table({"left": ids[left], "right": ids[right]})
    intersection_sizes = overlap[is_match].astype(np.int64)
    return pa.table(
        {
            "left": ids[np.minimum(left, right)],
            "right": ids[np.maximum(left, right)],
            "overlap": intersection_sizes,
            "jaccard": intersection_sizes
            / (sizes[left] + sizes[right] - intersection_sizes),
        }
    )
