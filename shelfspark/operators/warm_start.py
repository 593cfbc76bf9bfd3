"""Refit a stored model on new products, keeping its cluster IDs stable.

Unlike a fresh fit, this is deterministic and has no convergence tolerance: Lloyd's algorithm runs
from the stored centres until no product changes cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from shelfspark import runtime
from shelfspark.functions.formulas import collect_clusters_expr, named_exprs
from shelfspark.operators import kernels
from shelfspark.operators.passes import GroupState, init_group_states
from shelfspark.operators.point_blocks import Batch, Block, PointBlocks
from shelfspark.operators.scaling import SEGMENT_GROUP_KEYS, filter_usable_products
from shelfspark.operators.segment_model import SegmentModel

_REFIT_SCHEMA = """cluster INT, moved ARRAY<DOUBLE>, assigned_by ARRAY<DOUBLE>, iterations INT,
    converged BOOLEAN"""


@dataclass(frozen=True)
class RefitResult:
    """The result of ``refit``.

    Attributes:
        products: The usable products with ``start_cluster``, ``cluster`` and ``distance``.
        model: The stored scaling statistics with the final centres.
        progress: The ``iterations`` count and ``converged`` flag of each segment group.
    """

    products: DataFrame
    model: SegmentModel
    progress: DataFrame


def refit(model: SegmentModel, products: DataFrame) -> RefitResult:
    """Refit the model's centres on ``products``. Empty clusters keep their previous centre."""
    settings = model.scaler.settings
    model = model.materialized()
    scaled = runtime.materialize(
        model.locate(filter_usable_products(products, settings))
    )
    initial_centres = model.centres.groupBy(*SEGMENT_GROUP_KEYS).agg(
        *named_exprs(
            clusters=f"sort_array({collect_clusters_expr('struct(cluster, centre)')})"
        )
    )
    with PointBlocks(scaled.filter("point IS NOT NULL"), SEGMENT_GROUP_KEYS) as blocks:
        states = init_group_states(
            blocks,
            blocks.groups.join(initial_centres, list(SEGMENT_GROUP_KEYS)),
            _init_state,
        )
        for _ in range(settings.max_iterations):
            if not states.step(_compute_block_stats, np.add, _update_centres):
                break
        updated_centres = states.results(_report_fit, _REFIT_SCHEMA)
    results = runtime.materialize(
        model.centres.join(updated_centres, [*SEGMENT_GROUP_KEYS, "cluster"], "left")
    )

    def build_model(centre_column: str) -> SegmentModel:
        centres = results.selectExpr(
            *SEGMENT_GROUP_KEYS,
            "cluster",
            f"coalesce({centre_column}, centre) AS centre",
        )
        return SegmentModel(model.scaler, centres)

    final_model = build_model("moved")
    assignment_model = build_model("assigned_by")
    initial_assignments = model.label(scaled).withColumnRenamed(
        "cluster", "start_cluster"
    )
    labelled = final_model.measure(assignment_model.label(initial_assignments))
    progress = results.groupBy(*SEGMENT_GROUP_KEYS).agg(
        *named_exprs(
            iterations="zeroifnull(max(iterations))",
            converged="every(converged IS NOT FALSE)",
        )
    )
    return RefitResult(labelled.drop("point"), final_model, progress)


def _init_state(group: Row) -> GroupState:
    """Build a group's initial state. ``assigned_by`` holds the centres of the last assignment."""
    clusters, centres = map(np.array, zip(*group.clusters))
    return GroupState(
        clusters=clusters,
        centres=centres,
        assigned_by=centres,
        iterations=0,
        done=False,
    )


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Find the nearest centres using direct differences, so exact ties go to the lower ID."""
    return np.argmin(
        [np.square(points - centre).sum(axis=1) for centre in centres], axis=0
    )


def _compute_block_stats(block: Block, fit: GroupState) -> np.ndarray:
    """Return a block's coordinate sums, product count and reassignment count per cluster."""
    labels = _assign_clusters(block.points, fit.centres)
    is_reassigned = labels != _assign_clusters(block.points, fit.assigned_by)
    values = np.column_stack([block.points, np.ones(len(labels)), is_reassigned])
    return kernels.sum_by_cluster(
        labels[None], len(fit.centres), values * block.weights[:, None]
    )[0]


def _update_centres(fit: GroupState, sums: np.ndarray) -> None:
    sizes = sums[:, -2:-1]
    n_reassigned = sums[:, -1].sum()
    fit.assigned_by = fit.centres
    fit.centres = np.divide(
        sums[:, :-2], sizes, out=fit.centres.copy(), where=sizes > 0
    )
    fit.iterations += 1
    fit.done = bool(fit.iterations > 1 and n_reassigned == 0)


def _report_fit(fit: GroupState) -> Iterator[Batch]:
    yield {
        "cluster": fit.clusters,
        "moved": fit.centres,
        "assigned_by": fit.assigned_by,
        "iterations": np.full(len(fit.clusters), fit.iterations),
        "converged": np.full(len(fit.clusters), fit.done),
    }
