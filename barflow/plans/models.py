"""Jobs that train, persist and apply models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, struct, to_date

from barflow.models import (
    behaviour,
    direction,
    hidden_states,
    note_labels,
    regression,
    volatility,
)
from barflow.operators.bars import (
    BAR_KEY_COLUMNS,
    build_hourly_bars,
    priced_bars,
    filter_priced_ticks,
)
from barflow.session import cached
from barflow.sources.store import Store, publish
from barflow.sources.tables import read_table, read_ticks


def direction_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None, test_days: int = 7
) -> DataFrame:
    """Train a classifier to predict whether the next hourly close rises.

    The last ``test_days`` days are held out for evaluation.
    Writes ``model``, ``predictions`` and ``accuracy``, and returns ``predictions``.
    """
    ticks = read_ticks(spark, data_dir)
    last_day = filter_priced_ticks(ticks).select(to_date(F.max("ts"))).first()[0]
    test_start = date_sub(lit(last_day), test_days - 1)
    examples = direction.build_price_examples(build_hourly_bars(ticks)).where(
        col("went_up").isNotNull()
    )

    with cached(examples), Store(spark, output).commit() as commit:
        train_df = examples.where(to_date("next_ts") < test_start)
        commit.write(model=direction.fit(train_df, direction.PRICE_FEATURES))
        model = commit.read("model").select(struct("*")).scalar()
        predictions = examples.where(to_date("ts") >= test_start).select(
            "symbol",
            col("ts").alias("hour_start"),
            "went_up",
            direction.probability(model, direction.PRICE_FEATURES).alias("probability"),
        )
        commit.write(predictions=predictions, accuracy=direction.accuracy(predictions))
        return commit.read("predictions")


def learned_strategy_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None, memory_weeks: int = 0
) -> DataFrame:
    """Run a walk-forward backtest, retraining weekly on price and note features.

    Each week uses a model trained on the preceding ``memory_weeks`` weeks (all prior weeks if 0).
    Writes ``models``, ``equity_curve`` and weekly ``accuracy``, and returns ``equity_curve``.
    """
    examples = direction.with_note_features(
        direction.build_price_examples(build_hourly_bars(read_ticks(spark, data_dir))),
        read_table(spark, data_dir, "market_notes"),
    )
    feature_columns = (*direction.PRICE_FEATURES, *direction.NOTE_FEATURES)
    with cached(examples), Store(spark, output).commit() as commit:
        commit.write(
            models=direction.fit_weekly(examples, feature_columns, memory_weeks)
        )
        equity_curve = direction.backtest_predictions(
            examples, commit.read("models"), feature_columns
        ).select(
            "symbol",
            col("ts").alias("hour_start"),
            "week_start",
            "close",
            "probability",
            "went_up",
            "signal",
            "fill",
            "portfolio_value",
            "hold_value",
        )
        commit.write(equity_curve=equity_curve)
        commit.write(
            accuracy=direction.accuracy(commit.read("equity_curve"), "week_start")
        )
        return commit.read("equity_curve")


def note_sentiment_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sentiment classifier on labelled note text, and score held-out and unlabelled notes.

    Writes ``model``, ``predictions`` and holdout ``accuracy``, and returns ``predictions``.
    """
    notes = note_labels.extract_note_terms(read_table(spark, data_dir, "market_notes"))
    is_training = col("split") == "train"
    with cached(notes), Store(spark, output).commit() as commit:
        commit.write(model=note_labels.fit(notes.where(is_training)))
        predictions = note_labels.predict(
            notes.where(~is_training), commit.read("model")
        )
        commit.write(predictions=predictions)
        commit.write(accuracy=note_labels.accuracy(commit.read("predictions")))
        return commit.read("predictions").drop("sentiment")


def next_return_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an AR(1) model to each symbol's returns and forecast its next close. Writes ``models``."""
    models = regression.fit_next_return(priced_bars(read_ticks(spark, data_dir)))
    return publish(models, "models", output)


def volatility_model_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit each symbol's time-varying volatility and forecast one hour ahead. Writes ``models``."""
    models = volatility.fit_volatility(build_hourly_bars(read_ticks(spark, data_dir)))
    return publish(models, "models", output)


def symbol_behaviour_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, n_clusters: int = 4
) -> DataFrame:
    """Cluster symbols by hourly price behaviour, so a strategy can be chosen per cluster.

    Writes ``members``, cluster ``centres`` and feature ``scaling``, and returns ``members``.
    """
    features = behaviour.compute_behaviour_features(
        build_hourly_bars(read_ticks(spark, data_dir))
    )
    clusters = behaviour.cluster_symbols(features, n_clusters)
    return publish(
        clusters.members,
        "members",
        output,
        centres=clusters.centres,
        scaling=clusters.scaling,
    )


def hidden_regime_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_iterations: int = 30,
) -> DataFrame:
    """Fit a two-state hidden Markov model (calm and turbulent) across all symbols.

    Returns ``states``, the most likely state of each priced bar. Writes ``states`` and ``model``,
    whose ``converged`` column reports whether the fit converged.
    """
    observations = hidden_states.with_moves(priced_bars(read_ticks(spark, data_dir)))
    model = hidden_states.fit_hmm(observations, max_iterations)
    states = hidden_states.assign_states(observations, model).select(
        *BAR_KEY_COLUMNS, "close", "state", "turbulent_probability"
    )
    return publish(states, "states", output, model=model.to_frame(spark))
