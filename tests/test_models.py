"""Test exact model fits against brute-force references and approximate fits on held-out data."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import max_by, to_date
from pytest import approx

from barflow.functions.sentiment import LABELS
from barflow.models import behaviour, direction, hidden_states
from barflow.operators.bars import priced_bars
from barflow.plans import common_sql as sql
from barflow.plans import models
from barflow.sources.store import Store
from barflow.sources.tables import read_ticks
from tests.comparison import assert_same_rows, query_sorted_bars, run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    START,
    at,
    columns,
    create_df,
    collect_sorted_tuples,
    write_tables,
)


def to_pandas(df, *sort_cols):
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def load_hourly_closes(data_dir):
    return query_sorted_bars(data_dir, sql.closes("hour")).groupby("symbol").close


def compute_roc_auc(scores, labels):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


def write_tables_with_altered_future(data_dir, cutoff):
    """Write the edge-case tables, altering prices and dropping notes from ``cutoff`` onwards."""
    tables = generate_edge_case_tables()
    ticks = [
        (
            seq,
            symbol,
            ts,
            close * (2 + seq % 7) if close and str(ts) >= cutoff else close,
            published_at,
        )
        for seq, symbol, ts, close, published_at in tables["price_ticks"]
    ]
    notes = [note for note in tables["market_notes"] if str(note[2]) < cutoff]
    return write_tables(data_dir, price_ticks=ticks, market_notes=notes)


def test_direction_model_holdout_auc_meets_momentum_baseline(
    spark, sample_dir, tmp_path
):
    holdout = run_sql(
        sample_dir,
        f"""SELECT symbol, ts AS hour_start, lead(close) OVER w > close AS went_up, returns
        FROM {sql.rolling_statistics(sql.closes("hour"))} {sql.SERIES_WINDOW}
        QUALIFY went_up IS NOT NULL AND rolling_std IS NOT NULL
            AND ts::DATE > max(ts::DATE) OVER () - 7
        ORDER BY symbol, ts""",
    ).to_pandas()
    predictions_df = models.direction_classifier(spark, sample_dir, str(tmp_path))
    result = to_pandas(predictions_df, "symbol", "hour_start")
    assert result.drop(columns="probability").equals(holdout.drop(columns="returns"))
    assert result.probability.between(0, 1).all()
    baseline_auc = compute_roc_auc(holdout.returns, holdout.went_up)
    assert compute_roc_auc(result.probability, result.went_up) >= baseline_auc - 0.02
    metrics = Store(spark, str(tmp_path)).read("accuracy").first()
    assert metrics.accuracy == approx(
        ((result.probability > 0.5) == result.went_up).mean()
    )


def test_holdout_data_does_not_leak_into_direction_model(spark, odd_dir, tmp_path):
    fitted_models = []
    for data_dir in (
        odd_dir,
        write_tables_with_altered_future(tmp_path / "data", "2024-03-06"),
    ):
        models.direction_classifier(spark, data_dir, str(tmp_path / "store"))
        fitted_models.append(
            Store(spark, str(tmp_path / "store")).read("model").collect()
        )
    assert fitted_models[0] == fitted_models[1]


def test_direction_probability_is_half_without_training_data(spark, tmp_path):
    ticks = [(n, "A", at(n), 1 + n, at(n)) for n in range(7)]
    predictions_df = models.direction_classifier(
        spark, write_tables(tmp_path, price_ticks=ticks)
    )
    assert collect_sorted_tuples(predictions_df) == [
        ("A", at(4), True, 0.5),
        ("A", at(5), True, 0.5),
    ]


def test_learned_strategy_trades_on_predictions_without_look_ahead(
    spark, odd_dir, tmp_path
):
    equity_df = models.learned_strategy_backtest(spark, odd_dir)
    result = to_pandas(equity_df, "symbol", "hour_start")
    assert str(result.week_start.min()) == "2024-03-04" and result.fill.notna().any()
    for _, account in result.groupby("symbol"):
        cash, units = 1000.0, 0.0
        for bar in account.itertuples():
            if bar.probability > 0.52 and cash:
                cash, units = 0.0, cash / bar.close
            elif bar.probability < 0.48 and units:
                cash, units = units * bar.close, 0.0
            assert bar.portfolio_value == approx(cash + units * bar.close)

    altered_df = models.learned_strategy_backtest(
        spark, write_tables_with_altered_future(tmp_path, "2024-03-07")
    )
    before_cutoff = to_date("hour_start") < "2024-03-07"
    assert_same_rows(
        altered_df.where(before_cutoff).drop("went_up"),
        equity_df.where(before_cutoff).drop("went_up"),
    )


def test_weekly_models_train_on_full_history_by_default(spark):
    # Prices rise throughout the first week, then fall once in each of the next six weeks.
    hours = [*range(100), *range(168, 7 * 168, 168)]
    rows = [(at(hour), at(hour + 1), 0) for hour in hours]
    train_df = create_df(
        spark, rows, "ts timestamp_ntz, next_ts timestamp_ntz, mood double"
    )
    train_df = train_df.withColumn("went_up", to_date("ts") < "2024-01-08").coalesce(1)

    def fit_latest_odds(**options):
        weekly_models_df = direction.fit_weekly(train_df, ["mood"], **options)
        return math.exp(
            weekly_models_df.select(max_by("intercept", "week_start")).first()[0]
        )

    assert [fit_latest_odds(), fit_latest_odds(memory_weeks=4)] == approx(
        [101 / 6, 1 / 5], rel=1e-3
    )


def test_note_model_beats_majority_class_baseline_on_holdout(
    spark, sample_dir, tmp_path
):
    valid_notes_sql = (
        r"SELECT DISTINCT * FROM market_notes WHERE regexp_matches(body, '[\pL\pN]')"
    )
    notes = run_sql(sample_dir, f"{valid_notes_sql} ORDER BY note_id").to_pandas()
    is_train = notes.sentiment.isin(LABELS) & (notes.note_id % 5 != 0)
    notes_to_score = notes[~is_train].reset_index()
    predictions_df = models.note_sentiment_classifier(spark, sample_dir, str(tmp_path))
    result = to_pandas(predictions_df, "note_id")
    assert result.note_id.equals(notes_to_score.note_id)
    is_holdout = notes_to_score.sentiment.isin(LABELS)
    assert result.split.equals(is_holdout.map({True: "test", False: "unlabelled"}))

    accuracy = (result.predicted == notes_to_score.sentiment)[is_holdout].mean()
    majority_class = notes.sentiment[is_train].mode()[0]
    assert (
        accuracy
        >= (notes_to_score.sentiment[is_holdout] == majority_class).mean() + 0.25
    )
    assert Store(spark, str(tmp_path)).read("accuracy").first().accuracy == approx(
        accuracy
    )


@pytest.mark.parametrize("trained", [True, False])
def test_note_model_uses_full_text_and_ignores_case(spark, tmp_path, trained):
    # These notes are synthetic test data.
    training_notes = {
        1: ("Strongly Bullish", "it soars"),
        2: ("Strongly Bearish", "it sinks"),
    }
    bodies = ["sinks", "  SINKS ", "hm " * 20_000 + "sinks", "今", "?!", "", None]
    notes = (training_notes if trained else {}) | {
        10 + n: (None, body) for n, body in enumerate(bodies)
    }
    rows = [(note_id, None, START, None, *note) for note_id, note in notes.items()]
    data_dir = write_tables(tmp_path, market_notes=rows * 2)
    predictions_df = models.note_sentiment_classifier(spark, data_dir)
    result = columns(predictions_df, "note_id")
    assert result["note_id"] == [10, 11, 12, 13]
    assert set(result["predicted"]) <= set(LABELS)
    assert result["action"][:3] == ["SELL" if trained else "BUY"] * 3


def reference_garch(squared_returns, alpha, beta):
    long_run_variance = variance = sum(squared_returns) / len(squared_returns)
    loss = 0.0
    for squared_return in squared_returns:
        loss += math.log(variance) + squared_return / variance
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * squared_return
            + beta * variance
        )
    return loss / len(squared_returns), math.sqrt(variance)


def test_garch_fit_is_no_worse_than_coarse_grid_search(spark, odd_dir):
    squared_returns = {
        s: (np.diff(np.log(closes)) ** 2).tolist()
        for s, closes in load_hourly_closes(odd_dir)
    }
    expected = sorted(
        (symbol, len(values))
        for symbol, values in squared_returns.items()
        if len(values) >= 50 and any(values)
    )
    result = models.volatility_model_fit(spark, odd_dir).collect()
    assert sorted(row[:2] for row in result) == expected
    for row in result:
        values = squared_returns[row.symbol]
        assert min(row.alpha, row.beta) >= 0 and row.alpha + row.beta <= 0.99
        assert (row.loss, row.next_volatility) == approx(
            reference_garch(values, row.alpha, row.beta)
        )
        grid_losses = (
            reference_garch(values, a / 20, b / 20)[0]
            for a in range(20)
            for b in range(20 - a)
        )
        assert row.loss <= min(grid_losses) + 1e-6


def test_symbols_are_assigned_to_nearest_centroid(spark, sample_dir, tmp_path):
    clusters_df = models.symbol_behaviour_clusters(spark, sample_dir, str(tmp_path))
    result = to_pandas(clusters_df, "symbol").set_index("symbol")
    expected_features = {}
    for symbol, closes in load_hourly_closes(sample_dir):
        if len(r := closes.pct_change().to_numpy()[1:]) >= 20:
            expected_features[symbol] = [
                np.median(abs(r)),
                (r == 0).mean(),
                (r[1:] * r[:-1] > 0).mean(),
            ]
    features = result[list(behaviour.BEHAVIOUR_FEATURES)]
    assert list(features.index) == list(expected_features)
    np.testing.assert_allclose(features, list(expected_features.values()))

    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(result.cluster_no).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.typical_move.is_monotonic_increasing
    )
    nearest = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (nearest == result.cluster_no).mean() >= 0.99

    store = Store(spark, str(tmp_path))
    stored_centroids = to_pandas(store.read("centres"), "cluster_no")[
        list(behaviour.BEHAVIOUR_FEATURES)
    ]
    np.testing.assert_allclose(
        stored_centroids, features.groupby(result.cluster_no).mean()
    )
    assert store.read("scaling").first().flat_share.mean == approx(
        features.flat_share.mean()
    )
    assert_same_rows(models.symbol_behaviour_clusters(spark, sample_dir), clusters_df)


@pytest.mark.parametrize("moves", [[1], [1, 1, 1], [1, 1, 2], [1] * 200 + [2, 3, 900]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, moves):
    schema = "symbol string, typical_move double, flat_share double, trend_share double"
    features_df = create_df(
        spark, [(f"S{n}", move, 0.1, 0.3) for n, move in enumerate(moves)], schema
    )
    assignments_df = behaviour.cluster_symbols(features_df).members.select(
        "cluster_no", "typical_move"
    )
    assert collect_sorted_tuples(assignments_df.distinct()) == list(
        enumerate(sorted(set(moves)))
    )


def test_hmm_recovers_states_across_volatility_levels(spark, tmp_path):
    rng = np.random.default_rng(11)
    ticks, true_states = [], []
    for symbol, base_volatility in [("QUIET", 1e-4), ("WILD", 1e-2)]:
        is_turbulent = np.arange(1500) % 150 >= 100
        closes = np.exp(
            np.cumsum(rng.normal(0, base_volatility * np.where(is_turbulent, 4, 1)))
        )
        ticks += [
            (len(true_states) + n, symbol, at(n), close, at(n))
            for n, close in enumerate(closes)
        ]
        true_states += np.where(is_turbulent, "turbulent", "calm").tolist()

    data_dir = write_tables(tmp_path / "data", price_ticks=ticks)
    states = columns(
        models.hidden_regime_model(spark, data_dir, str(tmp_path / "store"))
    )["state"]
    assert np.mean(np.array(states) == true_states) >= 0.95
    model = columns(Store(spark, str(tmp_path / "store")).read("model"), "state")
    assert model["scale"][1] / model["scale"][0] == approx(4, rel=0.15)
    assert model["long_run_share"] == approx([2 / 3, 1 / 3], abs=0.06)
    assert model["converged"] == [True, True]


def test_hmm_fit_is_independent_of_segment_length(
    spark, odd_dir, monkeypatch, cut_above
):
    observations = hidden_states.with_moves(priced_bars(read_ticks(spark, odd_dir)))
    fitted_models = []
    cut_above(50)
    for segment_length in (10_000, 3):
        monkeypatch.setattr(hidden_states, "BARS_PER_STRETCH", segment_length)
        fitted_models.append(hidden_states.fit_hmm(observations, max_iterations=2))
    np.testing.assert_allclose(
        fitted_models[0].transitions, fitted_models[1].transitions
    )
    np.testing.assert_allclose(fitted_models[0].scales, fitted_models[1].scales)
    assert not fitted_models[0].converged


def test_hmm_fit_is_independent_of_chunking_and_partitioning(
    spark, odd_dir, monkeypatch, cut_above, rows_per_task
):
    def fit_and_predict():
        observations = hidden_states.with_moves(priced_bars(read_ticks(spark, odd_dir)))
        model = hidden_states.fit_hmm(observations, max_iterations=2)
        return model, hidden_states.assign_states(observations, model).rows

    monkeypatch.setattr(hidden_states, "BARS_PER_STRETCH", 7)
    unchunked_model, expected_df = fit_and_predict()
    cut_above(100)
    rows_per_task(100)
    chunked_model, states_df = fit_and_predict()
    np.testing.assert_allclose(chunked_model.transitions, unchunked_model.transitions)
    np.testing.assert_allclose(chunked_model.scales, unchunked_model.scales)
    assert_same_rows(states_df, expected_df)


def test_hmm_observations_are_not_reshuffled_per_iteration_or_pass(
    spark, odd_dir, capsys
):
    sc, job_counts = spark.sparkContext, []
    observations = hidden_states.with_moves(priced_bars(read_ticks(spark, odd_dir)))
    for n in (1, 2):
        sc.setLocalProperty("spark.jobGroup.id", f"fit {n}")
        try:
            model = hidden_states.fit_hmm(observations, max_iterations=n)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(f"fit {n}")))
    # Each iteration adds two Spark jobs: one for partial sums and one for the final aggregation.
    assert job_counts[1] - job_counts[0] == 2
    hidden_states.assign_states(observations, model).rows.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_state_probabilities_match_reference_forward_backward(
    spark, odd_dir, both_layouts
):
    model = hidden_states.HiddenMarkovModel(
        np.array([[0.9, 0.1], [0.3, 0.7]]), np.array([1.0, 4.0])
    )
    observations = hidden_states.with_moves(priced_bars(read_ticks(spark, odd_dir)))
    result = to_pandas(
        hidden_states.assign_states(observations, model).rows, "symbol", "ts", "seq"
    )
    assert len(result) == len(query_sorted_bars(odd_dir, sql.bars()))

    def update(state_probs, step):
        return state_probs @ step / (state_probs @ step).sum()

    for _, bars in result.groupby("symbol"):
        ratios = bars.move.to_numpy()[:, None] / model.scales
        likelihoods = np.nan_to_num((1 + ratios**2 / 6) ** -3.5 / model.scales, nan=1)
        steps = [model.transitions * likelihood for likelihood in likelihoods]
        forward = [
            *itertools.accumulate(steps, update, initial=np.array([0.75, 0.25]))
        ][1:]
        backward = [
            *itertools.accumulate(
                (s.T for s in steps[:0:-1]), update, initial=np.ones(2)
            )
        ]
        state_weights = np.array(forward) * backward[::-1]
        np.testing.assert_allclose(
            bars.turbulent_probability, state_weights[:, 1] / state_weights.sum(axis=1)
        )
