"""Predict, at answer time, the probability that a call will drop.

Drops cluster by site, cell and handset. The historical drop rate of each is used as a feature in a
logistic regression.
"""

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.functions.calls import is_dropped, subscriber
from celltrail.functions.events import site_id
from celltrail.models import TRIAL_CUTOFF
from celltrail.operators.joins import lookup_join
from celltrail.operators.rows import filter_not_null
from celltrail.plans.diagnostics import with_last_cell
from celltrail.scratch import materialise
from celltrail.sources.feeds import Inputs, read_calls, read_events

logger = logging.getLogger(__name__)

_MAX_ITERATIONS = 200
_LEG_KEYS = ("call_id", "answer_ts", "subscriber")
_RISK_KEYS = ("subscriber", "eci", "site_id")
_FEATURES = [f"{key}_risk" for key in _RISK_KEYS]
_FOLDS = 5

# Smoothing strength: at this many legs, a key's own drop rate and the prior have equal weight.
_PRIOR_LEGS = 20


def _with_risk_feature(
    legs: DataFrame, history: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Target-encode `key` as its smoothed historical drop log-odds relative to the base rate.

    Training legs use out-of-fold counts to avoid target leakage. Legs to be scored are in a
    separate fold that contributes no labels, so they use all training folds.
    """
    is_training = F.col("fold") < _FOLDS
    folds = history.groupBy(key, "fold").agg(
        F.count_if(is_training & F.col("dropped")).alias("drops"),
        F.count_if(is_training & ~F.col("dropped")).alias("holds"),
    )

    def out_of_fold_log_count(outcome: str, prior_rate: float) -> Column:
        count = F.sum(outcome).over(Window.partitionBy(key)) - F.col(outcome)
        return F.log1p(count / (_PRIOR_LEGS * prior_rate))

    risk = out_of_fold_log_count("drops", base_rate) - out_of_fold_log_count(
        "holds", 1 - base_rate
    )
    return lookup_join(
        legs, folds.select(key, "fold", risk.alias(f"{key}_risk")), [key, "fold"]
    )


def _fit_log_odds(training: DataFrame) -> Column:
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        training
    )
    labelled = vectors.withColumn("label", F.col("dropped").cast("double"))
    model = LogisticRegression(regParam=0.02, maxIter=_MAX_ITERATIONS, tol=1e-4).fit(
        labelled
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        logger.warning(
            "the drop model had not converged after %d steps", _MAX_ITERATIONS
        )
    weights = zip(_FEATURES, model.coefficients, strict=True)
    return sum(
        (F.col(name) * float(weight) for name, weight in weights),
        F.lit(model.intercept),
    )


def predict_drop_probabilities(
    calls: DataFrame, events: DataFrame, cutoff: int
) -> DataFrame:
    """Return each leg answered at or after `cutoff` with its outcome and `drop_probability`.

    Predictions use legs before the cutoff and the subscriber's last known cell at answer time.
    """
    answered = (
        filter_not_null(calls.select("*", subscriber()), *_LEG_KEYS)
        .groupBy(*_LEG_KEYS)
        .agg(F.max(is_dropped()).alias("dropped"))
    )
    is_training = F.col("answer_ts") < cutoff
    fold = F.when(is_training, F.pmod(F.hash(*_LEG_KEYS), F.lit(_FOLDS))).otherwise(
        _FOLDS
    )
    history = materialise(
        with_last_cell(answered, events, "answer_ts").select(
            *answered.columns, "eci", site_id(), fold.alias("fold")
        )
    )
    total, drops = (
        history.filter(is_training).agg(F.count("*"), F.count_if("dropped")).first()
    )
    base_rate = (drops + 0.5) / (total + 1)

    legs = history
    log_odds = F.lit(math.log(base_rate / (1 - base_rate)))
    if 0 < drops < total:
        for key in _RISK_KEYS:
            legs = _with_risk_feature(legs, history, key, base_rate)
        legs = materialise(legs.fillna(0.0, _FEATURES))
        log_odds = _fit_log_odds(legs.filter(is_training))
    probability = (1 / (1 + F.exp(-log_odds))).alias("drop_probability")
    return legs.filter(~is_training).select(*answered.columns, probability)


def predict_call_drop(
    spark: SparkSession, inputs: Inputs, cutoff: int = TRIAL_CUTOFF
) -> DataFrame:
    """Predict the drop probability of every call answered at or after `cutoff`."""
    return predict_drop_probabilities(
        read_calls(spark, inputs), read_events(spark, inputs), cutoff
    )
