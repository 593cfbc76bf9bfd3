"""Batched K-Means: all groups, values of k and restarts share each pass over the data.

A default segmentation is 360 runs, and a chain has that many per station. Fitting them one by one
with MLlib would launch thousands of jobs. Here each run is initialized from all points in its
group, and Lloyd's algorithm then iterates over all of them until that run converges. Blocks return
per-cluster sums, and only active runs take part in a pass.

Centre updates use momentum, which halves the passes needed by the slowest runs. A step that
increases inertia is replaced by a standard Lloyd step, so every run still reaches a local optimum.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfspark.operators import kernels, seeding
from shelfspark.operators.passes import (
    GroupState,
    GroupStates,
    init_group_states,
    merge_by_key,
)
from shelfspark.operators.point_blocks import Batch, Block, PointBlocks
from shelfspark.settings import DEFAULTS, Settings

BEST_RUNS_SCHEMA = "k INT, inertia DOUBLE, centres ARRAY<ARRAY<DOUBLE>>"

_MOMENTUM = 0.7
_REASSIGNMENT_TOLERANCE = 1 / 200

# Round centres and inertia to this many digits so that they do not depend on summation order.
_ROUNDING_DIGITS = 9
_EPSILON = 2 * 10.0**-_ROUNDING_DIGITS


def k_range_expr(settings: Settings) -> str:
    """Build a ``fit`` expression for every configured k where a group's silhouette is defined."""
    k_range = f"sequence({settings.k_min}, {settings.k_max})"
    return f"filter({k_range}, k -> k < n_products AND k <= n_points)"


def single_k_expr(k: int) -> str:
    """Build a ``fit`` expression for a single k, capped at a group's number of distinct points."""
    if k < 1:
        raise ValueError(f"Expected a k of at least 1, got {k}.")
    return f"array(INT(least({k:d}, n_points)))"


def fit(
    blocks: PointBlocks, k_values_expr: str, settings: Settings = DEFAULTS
) -> GroupStates:
    """Run all restarts for each group and each k in the SQL array expression ``k_values_expr``.

    In each resulting group state, ``runs`` maps k to a record array with each restart's ``centres``
    and ``inertia``. The minimum inertia never increases with k.
    """

    def init_seeding_state(group: Row) -> GroupState:
        return GroupState(ks=group.ks, candidates={}, done=not group.ks)

    def seed_runs(search: GroupState) -> GroupState:
        restarts = range(settings.restarts)
        pick_centres = partial(seeding.pick_centres, seed=settings.seed)
        return init_search_state(
            *(
                np.array([pick_centres(search, r, k) for r in restarts])
                for k in search.ks
            )
        )

    searches = init_group_states(
        blocks,
        blocks.groups.withColumn("ks", F.expr(k_values_expr)),
        init_seeding_state,
    )
    seeding.sample_candidates(searches, settings.restarts)
    searches.change(seed_runs)
    run_until_converged(searches, settings)
    return searches


def init_search_state(*initial_centres: np.ndarray) -> GroupState:
    """Create a search state from one (restarts, k, n_features) array per k, in ascending order."""
    return GroupState(
        runs={centres.shape[1]: _init_runs(centres) for centres in initial_centres},
        done=not initial_centres,
    )


def run_until_converged(searches: GroupStates, settings: Settings = DEFAULTS) -> None:
    """Iterate until every run has converged or reached the iteration limit."""
    searches.repeat(
        _compute_block_stats,
        merge_by_key(_merge_block_stats),
        partial(_update_search_state, settings),
    )


def winners(search: GroupState) -> GroupState:
    """Return the best run for each k: its ``inertia``, and its centres as ``clusterings`` to score."""
    best = {k: runs[runs["inertia"].argmin()] for k, runs in search.runs.items()}
    return GroupState(
        clusterings={
            k: _order_clusters_by_sales(run["centres"]) for k, run in best.items()
        },
        inertia={k: run["inertia"] for k, run in best.items()},
        done=not best,
    )


def report(best: GroupState) -> Iterator[Batch]:
    """Yield one row per k with the columns in ``BEST_RUNS_SCHEMA``."""
    for k, centres in best.clusterings.items():
        yield {
            "k": np.array([k]),
            "inertia": np.array([best.inertia[k]]),
            "centres": centres[None],
        }


def explode_centres(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each run into one row per cluster, with ``cluster`` and ``centre`` columns."""
    return runs.select(*keys, F.posexplode("centres").alias("cluster", "centre"))


def _order_clusters_by_sales(centres: np.ndarray) -> np.ndarray:
    """Sort centres by sales in descending order."""
    return centres[np.lexsort(-centres.T[::-1])]


def _init_runs(initial_centres: np.ndarray) -> np.ndarray:
    """Create one record per run, holding its best ``centres`` so far, their cluster ``means`` and
    the ``trial`` centres for the next pass. ``is_plain`` marks a trial equal to the means (no
    momentum), and ``is_slow`` marks a run whose means are within tolerance of its centres.
    """
    centre_fields = [
        (name, float, initial_centres.shape[1:])
        for name in ("centres", "means", "trial")
    ]
    flag_fields = [(name, bool) for name in ("is_plain", "is_slow", "is_open")]
    runs = np.zeros(
        len(initial_centres),
        [*centre_fields, *flag_fields, ("inertia", float), ("iterations", int)],
    )
    runs["trial"] = runs["means"] = initial_centres.round(_ROUNDING_DIGITS)
    runs["is_plain"] = runs["is_open"] = True
    return runs


def _compute_block_stats(block: Block, search: GroupState) -> dict:
    """Compute one block's partial aggregates for the trial centres of the active runs, keyed by k.

    These are each cluster's sums of coordinates, weights and squared norms; the reassigned weight
    for nearly converged runs; and, for runs with an empty cluster, the farthest point, prefixed
    with its squared distance.
    """
    points, stats_by_k = block.points, {}
    terms = np.column_stack(
        [points, np.ones(len(points)), np.square(points).sum(axis=1)]
    )
    terms *= block.weights[:, None]
    for k, runs in search.runs.items():
        runs = runs[runs["is_open"]]
        if not len(runs):
            continue
        labels = kernels.assign_clusters(points, runs["trial"])
        moments = kernels.sum_by_cluster(labels, k, terms)
        reassigned_weight = np.zeros(len(runs))
        within_tolerance = runs["is_slow"]
        if within_tolerance.any():
            previous_labels = kernels.assign_clusters(
                points, runs["centres"][within_tolerance]
            )
            reassigned_weight[within_tolerance] = (
                labels[within_tolerance] != previous_labels
            ) @ block.weights
        reseed_candidates = np.zeros((len(runs), 1 + points.shape[1]))
        for run in np.flatnonzero((moments[..., -2] == 0).any(axis=1)):
            squared_distances = np.square(points - runs["trial"][run, labels[run]]).sum(
                axis=1
            )
            reseed_candidates[run] = [
                squared_distances.max(),
                *points[squared_distances.argmax()],
            ]
        stats_by_k[k] = moments, reassigned_weight, reseed_candidates
    return stats_by_k


def _merge_block_stats(one: tuple, other: tuple) -> tuple:
    reseed_candidates = [max(pair) for pair in zip(one[2].tolist(), other[2].tolist())]
    return one[0] + other[0], one[1] + other[1], np.array(reseed_candidates)


def _update_search_state(settings: Settings, search: GroupState, totals: dict) -> None:
    for k, stats in totals.items():
        runs = search.runs[k]
        active_indices = np.flatnonzero(runs["is_open"])
        runs[active_indices] = _update_runs(runs[active_indices], *stats, settings)
    has_active_runs = any(runs["is_open"].any() for runs in search.runs.values())
    search.done = not (has_active_runs or _restart_on_inertia_increase(search))


def _update_runs(
    runs: np.ndarray,
    moments: np.ndarray,
    reassigned_weight: np.ndarray,
    reseed_candidates: np.ndarray,
    settings: Settings,
) -> np.ndarray:
    """Update the active runs for one k after a pass. A run accepts its trial centres unless the
    momentum step overshot or the pass showed that the run has already converged."""
    sizes = moments[..., -2]
    can_reseed = (sizes == 0).any(axis=1) & (reseed_candidates[:, 0] > _EPSILON)
    updated = _apply_trial_centres(
        runs, moments, can_reseed, reseed_candidates[:, 1:], settings.tolerance
    )

    overshot = ~runs["is_plain"] & ((updated["inertia"] > runs["inertia"]) | can_reseed)
    converged = runs["is_slow"] & (
        reassigned_weight <= _REASSIGNMENT_TOLERANCE * sizes[0].sum()
    )
    keep_centres = overshot | (converged & updated["is_open"])
    runs["trial"], runs["is_plain"], runs["is_open"] = runs["means"], True, ~converged
    runs[~keep_centres] = updated[~keep_centres]

    # A run continues past the iteration limit until no cluster is empty.
    runs["iterations"] += 1
    runs["is_open"] &= (runs["iterations"] < settings.max_iterations) | (
        can_reseed & ~keep_centres
    )
    return runs


def _apply_trial_centres(
    runs: np.ndarray,
    moments: np.ndarray,
    can_reseed: np.ndarray,
    farthest_points: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return the runs with trial centres applied, reseeding empty clusters at the farthest point."""
    sums = moments[..., :-2]
    sizes = moments[..., -2]
    squared_norms = moments[..., -1]
    centres, n_features = runs["trial"], sums.shape[2]
    fallback_centres = np.where(
        can_reseed[:, None, None], farthest_points[:, None], centres
    )
    means = np.divide(
        sums, sizes[..., None], out=fallback_centres, where=sizes[..., None] > 0
    )
    cluster_sse = np.maximum(squared_norms - sizes * np.square(means).sum(axis=2), 0)
    squared_shifts = np.square(means - centres).sum(axis=2)
    inertia = (cluster_sse + sizes * squared_shifts).sum(axis=1).round(_ROUNDING_DIGITS)
    group_moments = moments[0].sum(axis=0) / sizes[0].sum()
    mean_variance = (
        group_moments[-1] - np.square(group_moments[:-2]).sum()
    ) / n_features

    updated = runs.copy()
    updated["centres"], updated["means"] = centres, means.round(_ROUNDING_DIGITS)
    updated["inertia"] = [float(f"{value:.{_ROUNDING_DIGITS}e}") for value in inertia]
    updated["is_open"] = squared_shifts.max(axis=1) > n_features * _EPSILON**2
    updated["is_slow"] = ~can_reseed & (
        squared_shifts.sum(axis=1) <= tolerance * mean_variance
    )
    updated["is_plain"] = updated["is_slow"] | can_reseed | (runs["iterations"] == 0)
    momentum = (
        _MOMENTUM
        * ~updated["is_plain"][:, None, None]
        * (updated["means"] - runs["means"])
    )
    updated["trial"] = (updated["means"] + momentum).round(_ROUNDING_DIGITS + 1)
    return updated


def _restart_on_inertia_increase(search: GroupState) -> bool:
    """If a k has higher inertia than the previous k, restart its worst run from the previous k's
    best centres, which it can only improve on. Return whether a run was restarted."""
    for smaller_k_runs, larger_k_runs in pairwise(search.runs.values()):
        best = smaller_k_runs[smaller_k_runs["inertia"].argmin()]
        if larger_k_runs["inertia"].min() > best["inertia"]:
            worst_index = larger_k_runs["inertia"].argmax()
            larger_k_runs[[worst_index]] = _init_runs(
                np.resize(best["centres"], larger_k_runs["centres"][:1].shape)
            )
            return True
    return False


def compare_restarts(searches: GroupStates) -> DataFrame:
    """Return one row per run, with ``restart``, ``is_best`` and ``adjusted_rand`` against the best.

    The adjusted Rand index (Hubert and Arabie, 1985) is 1 for identical clusterings and about 0 for
    independent ones. It is computed from the contingency table of product counts per cluster pair.
    """
    searches.change(lambda search: GroupState(runs=search.runs, done=not search.runs))
    searches.step(
        _compute_contingency_tables, merge_by_key(np.add), _store_contingency_tables
    )
    output_schema = (
        f"{BEST_RUNS_SCHEMA}, restart INT, is_best BOOLEAN, adjusted_rand DOUBLE"
    )
    return searches.results(_report_restarts, output_schema)


def _compute_contingency_tables(block: Block, search: GroupState) -> dict:
    """Cross-tabulate a block's products by their cluster in each run and in the best run."""
    tables_by_k = {}
    for k, runs in search.runs.items():
        labels = kernels.assign_clusters(block.points, runs["centres"])
        best_run_weights = (
            np.eye(k)[labels[runs["inertia"].argmin()]] * block.weights[:, None]
        )
        tables_by_k[k] = kernels.sum_by_cluster(labels, k, best_run_weights)
    return tables_by_k


def _store_contingency_tables(search: GroupState, shared: dict) -> None:
    search.shared = shared


def _adjusted_rand_index(shared: np.ndarray) -> float:
    margins = (shared, shared.sum(axis=1), shared.sum(axis=0), shared.sum())
    joint_pairs, run_pairs, best_pairs, total_pairs = (
        np.sum(counts * (counts - 1) / 2) for counts in margins
    )
    if joint_pairs == run_pairs == best_pairs:
        return 1.0
    expected_pairs = run_pairs * best_pairs / total_pairs
    return (joint_pairs - expected_pairs) / (
        (run_pairs + best_pairs) / 2 - expected_pairs
    )


def _report_restarts(search: GroupState) -> Iterator[Batch]:
    for k, runs in search.runs.items():
        run_indices = np.arange(len(runs))
        yield {
            "k": np.full(len(runs), k),
            "inertia": runs["inertia"],
            "centres": np.array([*map(_order_clusters_by_sales, runs["centres"])]),
            "restart": run_indices + 1,
            "is_best": run_indices == runs["inertia"].argmin(),
            "adjusted_rand": np.array([*map(_adjusted_rand_index, search.shared[k])]),
        }
