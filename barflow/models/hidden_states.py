"""A two-state (calm and turbulent) hidden Markov model, pooled across symbols.

The observation is each bar's ``move``: the log return divided by the square root of elapsed time,
normalised by the symbol's typical move so that states describe periods rather than symbols.
Emissions follow a Student's t distribution with one scale per state; its heavy tails prevent a
single bad tick from being classified as turbulence. A bar with an unchanged price or timestamp has
a null move and is treated as a missing observation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exp,
    floor,
    inline,
    lag,
    lit,
    log,
    nullif,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from barflow.functions.times import MICROSECOND, elapsed
from barflow.operators import running
from barflow.operators.frames import make_struct, union_all
from barflow.operators.scans import (
    Steps,
    with_prefix_suffix_scans,
    scan_prefix_suffix_arrays,
)
from barflow.operators.series import CARRY, Series
from barflow.session import materialize

STATES = ("calm", "turbulent")
DEGREES_OF_FREEDOM = 6

# Training packs bars into segments of this length so that a task can vectorise across segments.
# Each segment receives its boundary probabilities, so the length does not affect the fit.
BARS_PER_STRETCH = 256

# Pseudo-counts added to every estimate, so that sparse or empty input still gives a sane model.
_PRIOR_TRANSITIONS = np.array([[0.98, 0.02], [0.06, 0.94]])
_PRIOR_SCALES = np.array([1.3, 3.0])


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters. ``transitions[i, j]`` is ``P(j | i)``, and ``scales`` are ascending."""

    transitions: np.ndarray
    scales: np.ndarray
    converged: bool = False

    @property
    def long_run(self) -> np.ndarray:
        """The stationary distribution, also used as the initial state distribution."""
        entry_probs = np.array([self.transitions[1, 0], self.transitions[0, 1]])
        return entry_probs / entry_probs.sum()

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a DataFrame with one row per state."""
        rows = [
            make_struct(
                state=state,
                scale=float(self.scales[i]),
                stay_probability=float(self.transitions[i, i]),
                long_run_share=float(self.long_run[i]),
                converged=self.converged,
            )
            for i, state in enumerate(STATES)
        ]
        return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def with_moves(bars: Series) -> Series:
    """Add each bar's ``move``, normalised by the geometric mean of the symbol's absolute moves."""

    def compute_raw_move(window: WindowSpec) -> dict[str, Column]:
        log_return = log("close") - log(lag("close").over(window))
        elapsed_us = elapsed(lag("ts").over(window), col("ts"), MICROSECOND)
        return {"move": nullif(try_divide(log_return, sqrt(elapsed_us)), lit(0.0))}

    move = col("move")
    return (
        bars.look_back(1, compute_raw_move)
        .overall(
            log_sizes=running.total(log(F.abs(move))),
            n_moves=running.count(move.isNotNull()),
        )
        .with_columns(move=move / exp(try_divide("log_sizes", "n_moves")))
        .drop("log_sizes", "n_moves")
    )


def fit_hmm(
    moves: Series, max_iterations: int = 30, tolerance: float = 1e-4
) -> HiddenMarkovModel:
    """Fit the model by expectation-maximisation (EM).

    Stops once the log-likelihood per move improves by less than ``tolerance``. ``converged`` is
    false if ``max_iterations`` is reached first. Moves are packed and materialised once up front,
    and each iteration collects only nine sums to the driver.
    """
    packed = replace(moves, whole=_pack_moves(replace(moves, pieces=None)))
    if moves.pieces is not None:
        pieces = _pack_moves(moves.apart(moves.dealt_pieces()))
        packed = replace(packed, pieces=pieces, is_dealt=True)

    model = HiddenMarkovModel(_PRIOR_TRANSITIONS, _PRIOR_SCALES)
    log_likelihood = -np.inf
    for _ in range(max_iterations):
        prev_log_likelihood = log_likelihood
        model, log_likelihood = _run_em_step(model, packed)
        if log_likelihood - prev_log_likelihood < tolerance:
            return replace(model, converged=True)
    return model


def assign_states(moves: Series, model: HiddenMarkovModel) -> Series:
    """Add the smoothed ``turbulent_probability`` and the most likely ``state``.

    Both depend on later moves in the series, so they have look-ahead bias and must not be used as
    trading signals.
    """
    # Each bar's transfer matrix: transition probability times the emission likelihood of its move.
    transfer = {}
    for (i, start), (j, end) in product(enumerate(STATES), repeat=2):
        likelihood = coalesce(
            _student_t_density(col("move"), float(model.scales[j])), lit(1.0)
        )
        transfer[_transition_name(start, end)] = (
            float(model.transitions[i, j]) * likelihood
        )

    past, future = col("past"), col("future")
    initial = dict(zip(STATES, model.long_run.tolist()))

    def prefix_weight(state: str) -> Column:
        forward = sum(
            initial[start] * past[_transition_name(start, state)] for start in STATES
        )
        return coalesce(forward, lit(initial[state]))

    def posterior_weight(state: str) -> Column:
        forward = sum(
            prefix_weight(start) * transfer[_transition_name(start, state)]
            for start in STATES
        )
        backward = sum(future[_transition_name(state, end)] for end in STATES)
        return forward * coalesce(backward, lit(1.0))

    calm, turbulent = map(posterior_weight, STATES)
    likely_state = when(col("turbulent_probability") > 0.5, "turbulent").otherwise(
        "calm"
    )
    return (
        with_prefix_suffix_scans(
            moves, ("past", "future"), transfer, _compose_transitions
        )
        .with_columns(turbulent_probability=turbulent / (calm + turbulent))
        .with_columns(state=likely_state)
        .drop("past", "future")
    )


def _student_t_density(
    move: Column | np.ndarray, scale: float | np.ndarray
) -> Column | np.ndarray:
    """Return the Student's t density, up to a constant factor."""
    return (1 + (move / scale) ** 2 / DEGREES_OF_FREEDOM) ** (
        -(DEGREES_OF_FREEDOM + 1) / 2
    ) / scale


def _transition_name(start: str, end: str) -> str:
    return f"{start}_to_{end}"


def _compose_transitions(first: Steps, second: Steps) -> Steps:
    """Multiply the transfer matrices of two adjacent segments, normalising to avoid underflow."""
    composed = {
        _transition_name(start, end): sum(
            first[_transition_name(start, via)] * second[_transition_name(via, end)]
            for via in STATES
        )
        for start, end in product(STATES, repeat=2)
    }
    total = sum(composed.values())
    return {name: prob / total for name, prob in composed.items()}


def _transition_names() -> list[str]:
    return [_transition_name(start, end) for start, end in product(STATES, repeat=2)]


def _compose_transition_arrays(
    first: np.ndarray, second: np.ndarray
) -> list[np.ndarray]:
    return list(
        _compose_transitions(
            dict(zip(_transition_names(), first)),
            dict(zip(_transition_names(), second)),
        ).values()
    )


def _pack_moves(short: Series) -> DataFrame:
    """Materialise one row per series, with its moves split into segments in ``stretches``.

    Each series must be short enough to fit in a single row.
    """

    def collect_sorted(order_col: str, value_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, value_col)))[value_col]

    segment_id = floor((col("bar_no") - 1) / BARS_PER_STRETCH).alias("stretch")
    numbered = short.running(bar_no=running.count())
    segments = numbered.aggregate(segment_id, moves=collect_sorted("bar_no", "move"))
    return materialize(
        segments.groupBy(*short.keys).agg(
            collect_sorted("stretch", "moves").alias("stretches")
        )
    )


def _with_boundary_probabilities(model: HiddenMarkovModel, packed: Series) -> DataFrame:
    """Return all ``stretches`` with their piece's ``past`` and ``future`` transfer matrices."""

    @arrow_udf("array<double>")
    def transfer_udf(segments: pa.Array) -> pa.Array:
        no_boundary = np.full((len(segments), len(_transition_names())), np.nan)
        probs = _propagate_segment_probabilities(
            model, segments, no_boundary, no_boundary
        )[-1].ravel()
        return pa.ListArray.from_arrays(
            range(0, len(probs) + 1, len(_transition_names())), probs
        )

    null_probs = lit(None).cast(
        f"struct<{', '.join(f'{name} double' for name in _transition_names())}>"
    )
    unsplit = packed.whole.select(
        "stretches", null_probs.alias("past"), null_probs.alias("future")
    )
    if packed.pieces is None:
        return unsplit
    matrices = packed.pieces.select(
        *packed.piece_keys, transfer_udf("stretches").alias("across")
    )
    transfer = {name: col("across")[i] for i, name in enumerate(_transition_names())}
    scanned = with_prefix_suffix_scans(
        packed.of_pieces(matrices), ("past", "future"), transfer, _compose_transitions
    )
    pieces = packed.with_carry(scanned.rows.withColumn(CARRY, struct("past", "future")))
    return union_all([unsplit, pieces.select("stretches", f"{CARRY}.*")])


def _propagate_segment_probabilities(
    model: HiddenMarkovModel, pieces: pa.ListArray, past: np.ndarray, future: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cumulative transfer matrices before and after each segment and through each piece.

    ``past`` and ``future`` cover the bars outside each piece. Values are NaN at series boundaries.
    """
    lengths = pieces.value_lengths().to_numpy() + 2
    last = np.cumsum(lengths) - 1
    first = last - lengths + 1
    interior = np.delete(np.arange(lengths.sum()), np.concatenate([first, last]))
    steps = np.empty((lengths.sum(), past.shape[1]))
    identity = np.eye(len(STATES)).ravel()
    steps[interior] = _compute_transfer_matrices(model, pieces.flatten()).reshape(
        len(interior), -1
    )
    steps[first], steps[last] = (
        np.where(np.isnan(end), identity, end) for end in (past, future)
    )
    prefix, suffix = (
        scan.T
        for scan in scan_prefix_suffix_arrays(
            steps.T, lengths, _compose_transition_arrays
        )
    )
    prefix[first + 1], suffix[last - 1] = past, future
    return (
        prefix[interior].reshape(-1, 2, 2),
        suffix[interior].reshape(-1, 2, 2),
        prefix[last],
    )


def _run_em_step(
    model: HiddenMarkovModel, packed: Series
) -> tuple[HiddenMarkovModel, float]:
    """Run one EM iteration; return the new model and the input model's log-likelihood per move."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = (
                np.column_stack(batch[name].flatten()) for name in ("past", "future")
            )
            past, future, _ = _propagate_segment_probabilities(
                model, batch["stretches"], *boundaries
            )
            sums = _expected_counts(model, batch["stretches"].flatten(), past, future)
            yield pa.record_batch({"sums": [sums]})

    partial_sums = _with_boundary_probabilities(model, packed).mapInArrow(
        run_e_step, "sums array<double>"
    )
    sums = partial_sums.select(*(F.sum(col("sums")[i]) for i in range(9))).first()
    n_transitions, n_moves, sum_squares, (log_likelihood,) = np.split(
        [s or 0.0 for s in sums], [4, 6, 8]
    )

    transitions = n_transitions.reshape(2, 2) + _PRIOR_TRANSITIONS
    transitions /= transitions.sum(axis=1, keepdims=True)
    scales = np.sqrt((sum_squares + _PRIOR_SCALES**2) / (n_moves + 1))
    scale_order = np.argsort(scales)
    updated = HiddenMarkovModel(
        transitions[np.ix_(scale_order, scale_order)], scales[scale_order]
    )
    return updated, log_likelihood / max(n_moves.sum(), 1)


def _compute_emissions(
    model: HiddenMarkovModel, sequences: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Return the bar mask, observation mask, moves and likelihoods by bar, sequence and state."""
    lengths = sequences.value_lengths().to_numpy()
    bar_mask = np.arange(lengths.max())[:, None] < lengths
    moves = np.full(bar_mask.shape, np.nan)
    moves.T[bar_mask.T] = sequences.flatten().to_numpy(zero_copy_only=False)
    observed = ~np.isnan(moves)[..., None]
    moves = np.nan_to_num(moves)[..., None]
    return (
        bar_mask[..., None],
        observed,
        moves,
        np.where(observed, _student_t_density(moves, model.scales), 1),
    )


def _compute_transfer_matrices(
    model: HiddenMarkovModel, sequences: pa.ListArray
) -> np.ndarray:
    """Compute the normalised probability of each sequence's moves, by start and end state."""
    matrices = np.eye(len(STATES))
    bar_mask, *_, likelihoods = _compute_emissions(model, sequences)
    for is_bar, likelihood in zip(bar_mask, likelihoods):
        updated = matrices @ model.transitions * likelihood[:, None, :]
        matrices = np.where(is_bar[:, None], updated, matrices)
        matrices /= matrices.sum(axis=(1, 2), keepdims=True)
    return matrices


def _expected_counts(
    model: HiddenMarkovModel,
    sequences: pa.ListArray,
    past: np.ndarray,
    future: np.ndarray,
) -> np.ndarray:
    """Run the forward-backward algorithm on a batch of sequences; axes are bar, sequence and state.

    ``past`` and ``future`` are the transfer matrices for the rest of each series, and are NaN at
    its boundaries. Returns four expected transition counts, each state's expected move count and
    weighted sum of squared moves, and the log-likelihood.
    """
    bar_mask, observed, moves, likelihoods = _compute_emissions(model, sequences)
    start_probs = model.long_run @ past
    start_probs /= start_probs.sum(axis=1, keepdims=True)
    end_weights = np.nan_to_num(future.sum(axis=2), nan=1)

    forward = np.empty_like(likelihoods)
    evidence = np.empty_like(moves)
    predicted = np.where(
        np.isnan(start_probs), model.long_run, start_probs @ model.transitions
    )
    for bar, likelihood in enumerate(likelihoods):
        joint = predicted * likelihood
        evidence[bar] = joint.sum(axis=1, keepdims=True)
        forward[bar] = joint / evidence[bar]
        predicted = forward[bar] @ model.transitions

    backward = np.empty_like(forward)
    transition_weights = np.zeros((2, 2))
    last_forward = forward[
        sequences.value_lengths().to_numpy() - 1, np.arange(len(sequences))
    ]
    beta = end_weights / (last_forward * end_weights).sum(axis=1, keepdims=True)
    for bar in reversed(range(len(moves))):
        backward[bar] = beta
        weighted_beta = likelihoods[bar] * beta / evidence[bar]
        prev_forward = forward[bar - 1] if bar else np.nan_to_num(start_probs)
        transition_weights += prev_forward.T @ (weighted_beta * bar_mask[bar])
        beta = np.where(bar_mask[bar], weighted_beta @ model.transitions.T, beta)

    occupancy = forward * backward * observed
    weights = (DEGREES_OF_FREEDOM + 1) / (
        DEGREES_OF_FREEDOM + (moves / model.scales) ** 2
    )
    return np.concatenate(
        [
            (transition_weights * model.transitions).ravel(),
            occupancy.sum(axis=(0, 1)),
            (occupancy * weights * moves**2).sum(axis=(0, 1)),
            [np.log(evidence).sum()],
        ]
    )
