"""Logistic regression models, pooled across symbols, that predict if the next hourly close rises.

A fitted model is a single row with an ``intercept`` and a ``weights`` map keyed by feature name, so
it can be stored, inspected and applied like any other table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    lag,
    lit,
    map_from_arrays,
    struct,
    tanh,
    when,
)

from barflow.functions.prices import ratio_or_zero
from barflow.functions.sentiment import label_to_action, text_to_action
from barflow.functions.times import (
    HOUR,
    MICROSECOND,
    WEEK,
    epoch_micros,
    floor_time,
    week_start,
)
from barflow.operators.backtests import with_buy_and_hold_value
from barflow.operators.features import compute_rolling_features
from barflow.operators.frames import create_empty_df, union_all
from barflow.operators.portfolio import ledger
from barflow.operators.series import Series
from barflow.session import run_concurrently

PRICE_FEATURES = (
    "small_move",
    "large_move",
    "relative_move",
    "stretch",
    "volatility",
    "unchanged",
)
NOTE_FEATURES = ("mood", "attention")

MODEL_SCHEMA = "intercept double, weights map<string, double>"

_REG_PARAM = 1e-3
# Partial sums are merged in nondeterministic order, so the last digits of a fit vary between runs.
_WEIGHT_DECIMALS = 8


def build_price_examples(hourly: Series) -> DataFrame:
    """Return complete bars with ``PRICE_FEATURES``, the next bar's time and the ``went_up`` label.

    Features are scale-free and bounded, so neither a symbol's price level nor a bad tick can
    dominate a fit. The label is null on each symbol's last bar.
    """
    close, returns = col("close"), col("returns")
    mean = col("rolling_mean")
    std = col("rolling_std")
    feature_exprs = {
        "small_move": tanh(returns / 0.001),
        "large_move": tanh(returns / 0.01),
        "relative_move": tanh(ratio_or_zero(returns * mean, std)),
        "stretch": tanh(ratio_or_zero(close - mean, std)),
        "volatility": tanh(std / mean / 0.01),
        "unchanged": (returns == 0).cast("double"),
    }
    labelled = (
        compute_rolling_features(hourly)
        .reversed()
        .look_back(
            1,
            lambda reversed_window: {
                "next_ts": lag("ts").over(reversed_window),
                "went_up": lag(close).over(reversed_window) > close,
            },
        )
    )
    return labelled.with_columns(**feature_exprs).select(
        "symbol", "ts", "close", "next_ts", "went_up", *PRICE_FEATURES
    )


def with_note_features(
    examples: DataFrame, notes: DataFrame, hours: int = 24
) -> DataFrame:
    """Add ``NOTE_FEATURES`` from the symbol's notes in the ``hours`` preceding each bar's hour.

    A note's sentiment comes from its label, falling back to its text if the label is null.
    """
    action = when(col("sentiment").isNull(), text_to_action(col("body"))).otherwise(
        label_to_action(col("sentiment"))
    )
    vote = (
        when(action == "BUY", 1).when(action == "SELL", -1).otherwise(0).alias("vote")
    )
    hourly_votes = (
        notes.select(
            "note_id", "symbol", floor_time(col("posted_at"), HOUR).alias("ts"), vote
        )
        .distinct()
        .groupBy("symbol", "ts")
        .agg(F.sum("vote").alias("votes"), count("*").alias("n_notes"))
    )
    hour_us = HOUR // MICROSECOND
    window = (
        Window.partitionBy("symbol")
        .orderBy("micros")
        .rangeBetween(-hours * hour_us, -hour_us)
    )
    votes = coalesce(F.sum("votes").over(window), lit(0))
    n_notes = coalesce(F.sum("n_notes").over(window), lit(0))
    return (
        union_all([examples, hourly_votes])
        .withColumn("micros", epoch_micros(col("ts")))
        .withColumns(
            {"mood": votes / (n_notes + 1), "attention": n_notes / (n_notes + 1)}
        )
        .where(col("n_notes").isNull())
        .select(*examples.columns, *NOTE_FEATURES)
    )


def fit(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a logistic regression of ``went_up`` on ``features``.

    One all-zero example per class acts as a prior, so the fit succeeds even when the training data
    is empty or contains a single class.
    """
    spark = examples.sparkSession
    observed = examples.select(
        col("went_up").cast("double").alias("label"), array(*features)
    )
    prior = spark.range(2, numPartitions=1).select(
        "id", array_repeat(lit(0.0), len(features))
    )
    training = observed.union(prior).toDF("label", "inputs")
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-5).fit(
        training.select("label", array_to_vector("inputs").alias("features"))
    )
    intercept, *weights = (
        round(float(value), _WEIGHT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    return spark.range(1, numPartitions=1).select(
        lit(intercept).alias("intercept"),
        map_from_arrays(lit(list(features)), lit(weights)).alias("weights"),
    )


def probability(model: Column, features: Sequence[str]) -> Column:
    """Return the probability of a rise under ``model``, a struct of a fitted model's columns."""
    log_odds = sum(
        (model["weights"][name] * col(name) for name in features), model["intercept"]
    )
    return 1 / (1 + exp(-log_odds))


def accuracy(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute classification accuracy, with the share of rises as a baseline."""
    is_correct = (col("probability") > 0.5) == col("went_up")
    return scored.groupBy(*group_cols).agg(
        count("went_up").alias("n_examples"),
        avg(is_correct.cast("int")).alias("accuracy"),
        avg(col("went_up").cast("int")).alias("rise_share"),
    )


def fit_weekly(
    examples: DataFrame, features: Sequence[str], memory_weeks: int = 0
) -> DataFrame:
    """Fit a walk-forward model per ``week_start`` after the first, on labels known before it.

    The training window covers the previous ``memory_weeks`` weeks, or all history if that is 0.
    """
    if memory_weeks < 0:
        raise ValueError(f"A model cannot remember {memory_weeks} weeks.")
    spark = examples.sparkSession
    label_date = col("next_ts").cast("date")

    def fit_week(week: date) -> DataFrame:
        training = examples.where(label_date < week)
        if memory_weeks:
            training = training.where(label_date >= week - memory_weeks * WEEK)
        return fit(training, features).withColumn("week_start", lit(week))

    weeks = sorted(examples.select(week_start(col("ts"))).distinct().collect())
    models = run_concurrently(spark, [partial(fit_week, week) for (week,) in weeks[1:]])
    return union_all(
        [create_empty_df(spark, f"week_start date, {MODEL_SCHEMA}"), *models]
    )


def backtest_predictions(
    examples: DataFrame,
    weekly_models: DataFrame,
    features: Sequence[str],
    margin: float = 0.02,
) -> Series:
    """Backtest the weekly models: buy above ``0.5 + margin`` and sell below ``0.5 - margin``.

    Each symbol's account opens on its first bar that has a model and carries over between weeks.
    """
    up_prob = col("probability")
    signal = when(up_prob > 0.5 + margin, "buy").when(up_prob < 0.5 - margin, "sell")
    # Safe to broadcast: there is one model per calendar week, regardless of the number of examples.
    scored = (
        examples.withColumn("week_start", week_start(col("ts")))
        .join(broadcast(weekly_models), "week_start")
        .withColumn(
            "probability", probability(struct("intercept", "weights"), features)
        )
        .withColumn("signal", signal)
    )
    return with_buy_and_hold_value(ledger(Series.bounded(scored, ["symbol"], ["ts"])))
