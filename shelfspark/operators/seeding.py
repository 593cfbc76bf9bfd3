"""K-Means centroid initialisation using k-means|| (Bahmani et al., 2012).

Each restart samples independently from all points in its group: one initial point, then two rounds
with probability proportional to the squared distance to the nearest candidate. A final pass weights
each candidate by the number of products nearest to it, and k-means++ selects k of them.
"""

from functools import partial

import numpy as np

from shelfspark.operators import kernels
from shelfspark.operators.passes import GroupState, GroupStates, merge_by_key
from shelfspark.operators.point_blocks import Block

_SAMPLING_ROUNDS = 2
_OVERSAMPLING_FACTOR = 2


def sample_candidates(searches: GroupStates, restarts: int) -> None:
    """Set per-restart ``candidates`` and ``weights`` on each search state, based on its ``ks``."""
    for round_no in range(_SAMPLING_ROUNDS + 1):
        searches.step(
            partial(_sample_block, restarts, round_no), _merge_samples, _add_candidates
        )
    searches.step(_compute_candidate_weights, merge_by_key(np.add), _store_weights)


def _sample_block(
    restarts: int, round_no: int, block: Block, search: GroupState
) -> tuple[int, dict]:
    """Return this round's sample size and the block's weighted sample for each restart."""
    sample_size = _OVERSAMPLING_FACTOR * max(search.ks) if round_no else 1
    samples = {}
    for restart in range(restarts):
        weights = block.weights
        if round_no:
            weights = (
                weights
                * kernels.find_nearest_neighbours(
                    block.points, search.candidates[restart]
                )[1]
            )
        stream_id = restart * (_SAMPLING_ROUNDS + 1) + round_no
        samples[restart] = kernels.weighted_sample(
            block.points, weights, block.draws, stream_id, sample_size
        )
    return sample_size, samples


def _merge_samples(one: tuple[int, dict], other: tuple[int, dict]) -> tuple[int, dict]:
    sample_size = one[0]
    return sample_size, merge_by_key(partial(kernels.earliest, sample_size))(
        one[1], other[1]
    )


def _add_candidates(search: GroupState, draws: tuple[int, dict]) -> None:
    new_candidates = {restart: rows[:, 1:] for restart, rows in draws[1].items()}
    search.candidates = merge_by_key(lambda a, b: np.vstack([a, b]))(
        search.candidates, new_candidates
    )


def _compute_candidate_weights(block: Block, search: GroupState) -> dict:
    def sum_weights(candidates: np.ndarray) -> np.ndarray:
        nearest, _ = kernels.find_nearest_neighbours(block.points, candidates)
        return np.bincount(nearest, block.weights, len(candidates))

    return {
        restart: sum_weights(candidates)
        for restart, candidates in search.candidates.items()
    }


def _store_weights(search: GroupState, weights: dict) -> None:
    search.weights = weights


def pick_centres(search: GroupState, restart: int, k: int, seed: int) -> np.ndarray:
    """Select k of a restart's candidates with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    candidates = search.candidates[restart]
    weights = search.weights[restart]
    sq_distances = kernels.squared_distances(candidates, candidates)
    rng = np.random.default_rng([seed, k, restart])
    centre_indices = []
    min_sq_distances = np.full(len(candidates), np.inf)
    for _ in range(k):
        cumulative_weights = np.cumsum(
            weights * min_sq_distances if centre_indices else weights
        )
        draws = cumulative_weights[-1] * rng.random(
            2 + int(np.log(k)) if centre_indices else 1
        )
        trial_indices = np.searchsorted(cumulative_weights[:-1], draws, "right")
        trial_sq_distances = np.minimum(sq_distances[trial_indices], min_sq_distances)
        best_trial = (trial_sq_distances @ weights).round(9).argmin()
        centre_indices.append(trial_indices[best_trial])
        min_sq_distances = trial_sq_distances[best_trial]
    return candidates[centre_indices]
