"""The steps that the yes-or-no predictions share: rates per category, and a logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    when,
)

from dayfold.functions.instants import DAY_MS, floor_div
from dayfold.operators.skew import lookup_join
from dayfold.storage import checkpoint_reliably, materialize_to_parquet

# Examples have a boolean label and a fold: one of the training folds, or this one if they are to be scored.
LABEL_COLUMN = "label"
FOLD_COLUMN = "fold"
SCORING_FOLD = -1
NUM_TRAINING_FOLDS = 5

# A category's rate is drawn towards the overall rate as if it had this many average examples more.
_PRIOR_EXAMPLES = 10
_REG_PARAM = 1e-4
# Probabilities stay strictly between 0 and 1, even in floating point.
_MAX_LOG_ODDS = 12.0


def assign_training_fold(time_ms: Column) -> Column:
    """Folds take turns by day, so that examples which are close in time, and alike, share a fold."""
    return pmod(floor_div(time_ms, DAY_MS), lit(NUM_TRAINING_FOLDS)).cast("int")


def predict_probability(
    examples: DataFrame, features: Sequence[str], categories: Sequence[Sequence[str]]
) -> DataFrame:
    """The examples to score, with a ``probability`` that is learned from the training folds alone.

    The model weighs the numeric ``features`` and, for each of the ``categories``, how often the label was
    true for the example's value of it. Those rates are a table, so a category may have any number of values.
    """
    examples = materialize_to_parquet(examples)
    size, positives = (
        _filter_training_examples(examples)
        .agg(F.count("*"), count_if(LABEL_COLUMN))
        .first()
    )
    base_rate = (positives + 1) / (size + 2)
    if positives in (0, size):
        return _score_examples(examples, _log_odds(lit(base_rate)))

    rates = {"_".join([*category, "log_odds"]): category for category in categories}
    rated = examples
    for name, category in rates.items():
        rated = lookup_join(
            rated,
            _compute_out_of_fold_rates(
                _filter_training_examples(examples), category, base_rate
            ),
            [*category, FOLD_COLUMN],
            "left",
        )
        rated = rated.withColumn(
            name, _log_odds(coalesce("rate", lit(base_rate)))
        ).drop("rate")
    # Fitting reads its input twice, and scoring once more.
    rated = materialize_to_parquet(rated)
    return _score_examples(
        rated, _fit_log_odds(_filter_training_examples(rated), [*features, *rates])
    )


def _compute_out_of_fold_rates(
    training: DataFrame, category: Sequence[str], base_rate: float
) -> DataFrame:
    """Per category and fold, the label's ``rate`` in the other folds, so that no example sees its own label."""
    seen = training.groupBy(*category, FOLD_COLUMN).agg(
        F.count("*").alias("size"), count_if(LABEL_COLUMN).alias("positives")
    )
    is_seen = col(FOLD_COLUMN) != SCORING_FOLD
    with_unseen = seen.withColumn(
        FOLD_COLUMN, explode(array(FOLD_COLUMN, lit(SCORING_FOLD)))
    ).repartition(*category)

    def elsewhere(count: str) -> Column:
        own = when(is_seen, col(count)).otherwise(0)
        return F.sum(own).over(Window.partitionBy(*category)) - own

    rate = (elsewhere("positives") + _PRIOR_EXAMPLES * base_rate) / (
        elsewhere("size") + _PRIOR_EXAMPLES
    )
    return checkpoint_reliably(
        with_unseen.select(*category, FOLD_COLUMN, rate.alias("rate")).distinct()
    )


def _fit_log_odds(training: DataFrame, features: Sequence[str]) -> Column:
    """A fitted logistic regression as a plain expression, so that scoring is part of the generated code."""
    vectors = training.select(
        col(LABEL_COLUMN).cast("double"),
        array_to_vector(array(*features)).alias("features"),
    )
    model = LogisticRegression(
        labelCol=LABEL_COLUMN, regParam=_REG_PARAM, tol=1e-4
    ).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    return sum(
        (weight * col(name) for weight, name in zip(weights, features)),
        lit(model.intercept),
    )


def _score_examples(examples: DataFrame, log_odds: Column) -> DataFrame:
    bounded = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    return examples.filter(col(FOLD_COLUMN) == SCORING_FOLD).withColumn(
        "probability", 1 / (1 + exp(-bounded))
    )


def _filter_training_examples(examples: DataFrame) -> DataFrame:
    return examples.filter(col(FOLD_COLUMN) != SCORING_FOLD)


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
