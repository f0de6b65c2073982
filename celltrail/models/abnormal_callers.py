"""Detect phone numbers with automated calling patterns.

A bulk dialer places many short calls to distinct callees and is rarely called back. A SIM box
terminates international calls as local ones: it has similar volume, callee diversity and
outgoing-to-incoming ratio, but normal call durations and no mobility.

The baseline is estimated from the callers themselves, as the median and scale of each feature.
Quantiles are used because they are robust to the outliers being detected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.calls import contact, is_incoming, subscriber
from celltrail.functions.phones import is_digits, normalise_phone
from celltrail.functions.times import elapsed_seconds
from celltrail.operators.rows import filter_not_null
from celltrail.scratch import materialise
from celltrail.sources.feeds import Inputs, read_calls, read_events

_QUARTILES = [0.25, 0.5, 0.75]

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Lower bound on a feature's scale, so that near-identical callers do not inflate every score.
_MIN_SPREAD = 0.25


def build_caller_profiles(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate call and mobility metrics per normalised subscriber number with outgoing calls."""
    legs = calls.select(
        "call_id",
        "start_ts",
        normalise_phone(subscriber()).alias("phone"),
        normalise_phone(contact()).alias("contact"),
        (~is_incoming()).alias("outgoing"),
        elapsed_seconds("answer_ts", "end_call_ts").alias("talk"),
    )
    is_outgoing = F.col("outgoing")
    call_stats = (
        legs.filter(is_digits("phone"))
        .groupBy("call_id", "start_ts", "phone", "contact", is_outgoing)
        .agg(F.max("talk").alias("talk"))
        .groupBy("phone")
        .agg(
            F.count_if(is_outgoing).alias("calls_out"),
            F.count_if(~is_outgoing).alias("calls_in"),
            F.count_distinct(F.when(is_outgoing, F.col("contact"))).alias("callees"),
            F.expm1(F.avg(F.when(is_outgoing, F.log1p("talk")))).alias(
                "typical_talk_seconds"
            ),
        )
        .filter(F.col("calls_out") > 0)
    )
    mobility_stats = (
        filter_not_null(
            events.select(normalise_phone("msisdn").alias("phone"), "eci"), "eci"
        )
        .groupBy("phone")
        .agg(F.count_distinct("eci").alias("cells"))
    )
    return call_stats.join(mobility_stats, "phone", "left").fillna(0, ["cells"])


def _anomaly_features() -> dict[str, Column]:
    """Return log-scale features where higher values indicate more automated behaviour."""
    calls_out = F.col("calls_out")
    callees = F.col("callees")
    return {
        "volume": F.log(calls_out),
        "scatter": F.log((callees + 1) / (calls_out - callees + 1)),
        "one_sidedness": F.log((calls_out + 1) / (F.col("calls_in") + 1)),
        "brevity": -F.log1p("typical_talk_seconds"),
        "stillness": -F.log("cells"),
    }


def _robust_z_scores(profiles: DataFrame) -> dict[str, Column]:
    """Return each feature's z-score based on its median and IQR, or 0 where it is null."""
    features = _anomaly_features()
    quartiles = profiles.agg(
        *(
            F.percentile_approx(expr, _QUARTILES).alias(name)
            for name, expr in features.items()
        )
    ).first()
    scores = {}
    for name, expr in features.items():
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD)
        scores[name] = F.coalesce((expr - median) / scale, F.lit(0.0))
    return scores


def detect_abnormal_callers(
    calls: DataFrame, events: DataFrame, threshold: float = 2.0
) -> DataFrame:
    """Return each caller's profile and `anomaly_score`, plus the `pattern` of `flagged` callers.

    A pattern's score is the minimum z-score of its features, so that a busy but legitimate caller
    is not flagged for volume alone.
    """
    profiles = materialise(build_caller_profiles(calls, events))
    z = _robust_z_scores(profiles)
    automation_score = F.least(z["volume"], z["scatter"], z["one_sidedness"])
    pattern = F.when(z["brevity"] >= threshold, "bulk_dialer").otherwise("sim_box")
    return (
        profiles.withColumn(
            "anomaly_score",
            F.least(automation_score, F.greatest(z["brevity"], z["stillness"])),
        )
        .withColumn("flagged", F.col("anomaly_score") >= threshold)
        .withColumn("pattern", F.when(F.col("flagged"), pattern))
    )


def flag_abnormal_callers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score every caller and flag those that behave like bulk dialers or SIM boxes."""
    return detect_abnormal_callers(
        read_calls(spark, inputs), read_events(spark, inputs)
    )
