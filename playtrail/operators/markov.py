"""Hitting probabilities and removal effects for a Markov chain of observed transitions.

The input is aggregated transition counts: ``source``, ``target`` and ``transitions``, where a null
target ends the walk. Its size depends on the number of states, not on the size of the log. Let Q be
the transition matrix without the goal's outgoing transitions. All results derive from the
fundamental matrix N = I + Q + Q^2 + ..., which exists because every observed walk terminates.

N holds the expected visits for every pair of connected states, so it is never materialised. Only
matrix-vector products are needed, and these are computed iteratively from the sparse Q.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.workspace import checkpoint, distribute_package

# Number of states for which each task computes expected return visits.
STATES_PER_TASK = 256
_VALUES_PER_SOLVE = 2**18
_MAX_SEARCH_DIRECTIONS = 30
_RESIDUAL_TOLERANCE = 1e-16
_TOLERANCE = 1e-13


def compute_hitting_probabilities(transitions: DataFrame, goal: int) -> DataFrame:
    """Return each ``state`` with its outgoing ``n_events`` and ``chance`` of reaching ``goal``."""
    distribute_package(transitions.sparkSession)
    schema = "state bigint, n_events bigint, chance double"
    return transitions.groupBy(F.lit(True)).applyInArrow(
        lambda edges: _solve_hitting_probabilities(edges, goal), schema
    )


def compute_removal_effects(transitions: DataFrame, goal: int) -> DataFrame:
    """For each ``state``, compute the probability of reaching ``goal`` from the observed starts:

    * ``base_chance``: by any path;
    * ``chance_without``: without first visiting that state.
    """
    distribute_package(transitions.sparkSession)
    transitions = checkpoint(transitions)
    n_tasks = transitions.select("source").distinct().count() // STATES_PER_TASK + 1

    def solve_group(key: tuple, edges: pa.Table) -> pa.Table:
        return _solve_removal_effects(edges, goal, slice(key[0].as_py(), None, n_tasks))

    replicated = transitions.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1)))
    )
    schema = "state bigint, base_chance double, chance_without double"
    return (
        replicated.repartition(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(solve_group, schema)
    )


def _solve_hitting_probabilities(edges: pa.Table, goal: int) -> pa.Table:
    chain = _MarkovChain(edges, goal)
    return pa.table(
        {"state": chain.states, "n_events": chain.n_events, "chance": chain.chances}
    )


def _solve_removal_effects(edges: pa.Table, goal: int, state_slice: slice) -> pa.Table:
    chain = _MarkovChain(edges, goal)
    base_prob = chain.start_shares @ chain.chances
    visit_probs = chain.visits()[state_slice] / chain.return_visits(state_slice)
    probs_after_removal = base_prob - visit_probs * chain.chances[state_slice]
    return pa.table(
        {
            "state": chain.states[state_slice],
            "base_chance": np.full(len(probs_after_removal), base_prob),
            "chance_without": np.where(
                probs_after_removal > _TOLERANCE, probs_after_removal, 0.0
            ),
        }
    )


class _MarkovChain:
    """A Markov chain stored as a sparse transition matrix.

    Q is scaled by the square roots of the per-state event counts. A state's inflow never exceeds
    its outflow, so the scaled matrix is a contraction, which ensures that the solver converges.
    """

    def __init__(self, edges: pa.Table, goal: int) -> None:
        edges = edges.sort_by([("source", "ascending"), ("target", "ascending")])
        counts = edges["transitions"].to_numpy()
        has_target = edges["target"].is_valid().to_numpy()
        self.states, first_indices, sources = np.unique(
            edges["source"].to_numpy(), return_index=True, return_inverse=True
        )
        self.n_events = np.add.reduceat(counts, first_indices)
        self.scale, self.is_goal = np.sqrt(self.n_events), self.states == goal

        targets = np.searchsorted(self.states, edges["target"].drop_null().to_numpy())
        sources = sources[has_target]
        counts = counts[has_target]
        n_starts = self.n_events - np.bincount(targets, counts, len(self.states))
        self.start_shares = n_starts / n_starts.sum()
        values = (
            counts / self.scale[sources] / self.scale[targets] * ~self.is_goal[sources]
        )
        self.forwards = (sources, targets, values)
        self.backwards = (targets, sources, values)

    @functools.cached_property
    def chances(self) -> np.ndarray:
        """The probability of reaching the goal from each state."""
        (solution,) = _solve(self.forwards, (self.is_goal * self.scale)[None])
        return np.where(self.is_goal, 1.0, (solution / self.scale).clip(0, 1))

    def visits(self) -> np.ndarray:
        """Return the expected visits to each state under the observed start distribution."""
        (solution,) = _solve(self.backwards, (self.start_shares / self.scale)[None])
        return (solution * self.scale).clip(min=0)

    def return_visits(self, state_slice: slice) -> np.ndarray:
        """Return the expected visits to each selected state from itself (diagonal entries of N)."""
        indices = np.arange(len(self.states))
        batch_size = max(_VALUES_PER_SOLVE // (len(indices) + len(self.forwards[0])), 1)
        diagonal = []
        for batch in np.split(
            indices[state_slice],
            range(batch_size, len(indices[state_slice]), batch_size),
        ):
            is_diagonal = batch[:, None] == indices
            diagonal.append(
                _solve(self.forwards, is_diagonal.astype(float))[is_diagonal]
            )
        return np.concatenate(diagonal)


def _solve(
    matrix: tuple[np.ndarray, np.ndarray, np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve x - Mx = b for each row b of ``rhs`` with the generalised conjugate residual method.

    Fixed-point iteration would need as many steps as there are events in the longest walks.
    Unreachable entries are never updated, so they remain exactly 0.
    """
    rows, columns, values = matrix
    flat_indices = (np.arange(len(rhs))[:, None] * rhs.shape[1] + rows).ravel()

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", a, b)[:, None]

    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    directions = []
    while (
        unconverged := dot(residual, residual) > _RESIDUAL_TOLERANCE**2 * dot(rhs, rhs)
    ).any():
        direction = residual * unconverged
        matvec = np.bincount(
            flat_indices, (direction[:, columns] * values).ravel(), direction.size
        )
        basis_vector = direction - matvec.reshape(direction.shape)
        for prev_direction, prev_basis_vector in directions:
            coefficient = dot(basis_vector, prev_basis_vector)
            direction -= coefficient * prev_direction
            basis_vector -= coefficient * prev_basis_vector
        norm = np.sqrt(dot(basis_vector, basis_vector))
        direction, basis_vector = (
            v / np.where(norm > 0, norm, np.inf) for v in (direction, basis_vector)
        )
        step_size = dot(residual, basis_vector)
        solution += step_size * direction
        residual -= step_size * basis_vector
        should_restart = len(directions) + 1 >= min(
            _MAX_SEARCH_DIRECTIONS, rhs.shape[1]
        )
        directions = [] if should_restart else [*directions, (direction, basis_vector)]
    return solution
