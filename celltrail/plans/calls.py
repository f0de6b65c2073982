"""Reports that use only call legs: quality, pairing and concurrency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.functions.calls import (
    INCOMING,
    OUTGOING,
    is_answered,
    is_dropped,
    subscriber,
)
from celltrail.functions.times import DAY, HOUR, elapsed_seconds, floor_to
from celltrail.operators.joins import band_join, lookup_join
from celltrail.operators.rows import filter_not_null, union_by_name
from celltrail.operators.sequences import compute_running_counts
from celltrail.plans.detection import CALL_KEYS, TOLERANCE
from celltrail.schemas import CALL_PARTITION
from celltrail.scratch import materialise
from celltrail.sources.feeds import Inputs, read_calls


def quality_rollup(calls: DataFrame) -> DataFrame:
    """Aggregate answer, success and drop metrics of distinct call rows by hour, day and overall."""
    setup = elapsed_seconds("start_ts", "ringing_ts")
    talk = elapsed_seconds("answer_ts", "end_call_ts")
    metrics = {
        "legs": F.count("*"),
        "answered": F.count_if(is_answered()),
        "succeeded": F.count_if(F.col("call_state") == "SUCCESS"),
        "dropped": F.count_if(is_answered() & is_dropped()),
        "setups": F.count(setup),
        "setup_seconds": F.sum(setup.cast("double")),
        "talks": F.count(talk),
        "talk_seconds": F.sum(talk.cast("double")),
    }
    hourly = (
        calls.distinct()
        .groupBy(*CALL_PARTITION)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )

    # Unlike `DataFrame.rollup`, a plain aggregate returns the grand total even for an empty table.
    def sum_by(grain: str, *keys: str) -> DataFrame:
        sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics)
        return hourly.groupBy(*keys).agg(*sums).withColumn("grain", F.lit(grain))

    return union_by_name(
        sum_by("hour", *CALL_PARTITION), sum_by("day", "part_date"), sum_by("all")
    ).select(
        "grain",
        *CALL_PARTITION,
        "legs",
        "answered",
        "succeeded",
        "dropped",
        F.try_divide("answered", "legs").alias("answer_rate"),
        F.try_divide("dropped", "answered").alias("drop_rate"),
        F.try_divide("setup_seconds", "setups").alias("mean_setup_seconds"),
        F.try_divide("talk_seconds", "talks").alias("mean_talk_seconds"),
    )


def pair_legs(calls: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Left join each outgoing leg to its incoming leg, matching on mutually nearest start times.

    Ties are broken by earliest start, then smallest ID. Among legs with the same phone numbers,
    type and start second, only the smallest ID can match, so the rest skip the band join.
    """
    phone_cols = ["from_phone_enc", "to_phone_enc"]
    leg_keys = ["call_id", "start_ts", *phone_cols]
    legs = filter_not_null(calls, *leg_keys)
    outgoing = legs.filter(F.col("call_type") == OUTGOING)
    incoming = legs.filter(F.col("call_type") == INCOMING)

    def deduplicate_per_second(df: DataFrame) -> DataFrame:
        return df.groupBy("start_ts", *phone_cols).agg(
            F.min("call_id").alias("call_id")
        )

    candidates = band_join(
        deduplicate_per_second(outgoing),
        deduplicate_per_second(incoming).toDF("mt_start_ts", *phone_cols, "mt_call_id"),
        phone_cols,
        "start_ts",
        "mt_start_ts",
        tolerance,
    ).withColumn("lag_seconds", F.col("mt_start_ts") - F.col("start_ts"))

    def is_nearest(start: str, other_start: str) -> Column:
        window = Window.partitionBy(start, *phone_cols).orderBy(
            F.abs("lag_seconds"), other_start
        )
        return F.row_number().over(window) == 1

    is_mutual = is_nearest("start_ts", "mt_start_ts") & is_nearest(
        "mt_start_ts", "start_ts"
    )
    pairs = candidates.withColumn("mutual", is_mutual).filter("mutual")
    return (
        outgoing.select(*leg_keys)
        .distinct()
        .join(pairs.select(*leg_keys, "mt_call_id", "lag_seconds"), leg_keys, "left")
    )


def compute_peak_concurrency(calls: DataFrame, max_duration: int = DAY) -> DataFrame:
    """Compute peak concurrent legs per clock hour, dropping legs over `max_duration` as invalid.

    Each leg is exploded into every hour it overlaps, so hours are independent and each running sum
    covers at most 3,600 seconds.
    """
    start = F.col("start_ts")
    end = F.col("end_call_ts")
    hour = F.col("hour_start")
    legs = calls.filter(
        elapsed_seconds("start_ts", "end_call_ts").between(1, max_duration)
    )
    hours = F.sequence(floor_to(start, HOUR), floor_to(end - 1, HOUR), F.lit(HOUR))
    deltas = F.array(
        F.struct(
            F.greatest(start - hour, F.lit(0)).alias("second"), F.lit(1).alias("change")
        ),
        F.struct(
            F.least(end - hour, F.lit(HOUR)).alias("second"), F.lit(-1).alias("change")
        ),
    )
    net_changes = (
        legs.select(*CALL_KEYS)
        .distinct()
        .withColumn("hour_start", F.explode(hours))
        .select(hour, F.inline(deltas))
        .groupBy(hour, "second")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = F.sum("change").over(Window.partitionBy(hour).orderBy("second"))
    peak_sort_key = F.struct("in_progress", -F.col("second"))
    return (
        net_changes.withColumn("in_progress", concurrency)
        .groupBy(hour)
        .agg(
            F.max("in_progress").alias("peak_legs"),
            (hour + F.max_by("second", peak_sort_key)).alias("peak_time"),
            F.sum(-F.col("change") * F.col("second")).alias("leg_seconds"),
        )
    )


def find_overlapping_legs(calls: DataFrame) -> DataFrame:
    """Return answered legs that overlap a leg of the same subscriber with a different `call_id`.

    Two running counts per subscriber avoid a pairwise self-join: a leg's overlap count is the
    number of legs answered before it ends, minus those ended by the time it is answered. If a
    `call_id` has multiple legs, the same counts within that ID are subtracted.
    """
    call_keys = ["call_id", "subscriber"]
    keys = [*call_keys, "answer_ts", "end_call_ts"]
    legs = materialise(
        filter_not_null(
            calls.select("call_id", subscriber(), "answer_ts", "end_call_ts"), *keys
        )
        .filter(F.col("answer_ts") < F.col("end_call_ts"))
        .distinct()
    )
    multi_leg_calls = legs.groupBy(*call_keys).count().filter(F.col("count") > 1)
    scoped_legs = union_by_name(
        legs.withColumns({"sign": F.lit(1), "scope_id": F.lit(0)}),
        lookup_join(legs, multi_leg_calls, call_keys, "left_semi").withColumns(
            {"sign": F.lit(-1), "scope_id": F.col("call_id")}
        ),
    )
    at_answer = F.col("at_answer")
    sign = F.col("sign")
    endpoints = scoped_legs.withColumn(
        "at_answer", F.explode(F.lit([True, False]))
    ).withColumn(
        "time", F.when(at_answer, F.col("answer_ts")).otherwise(F.col("end_call_ts"))
    )
    scope = ["scope_id", "sign", "subscriber"]
    counts = compute_running_counts(
        endpoints, scope, "time", answers=at_answer, ends=~at_answer
    )

    others_answered = F.col("answers_so_far") - 1
    ended = F.col("ends_so_far")
    overlaps = F.when(at_answer, -ended).otherwise(others_answered - F.col("answers"))
    return (
        lookup_join(endpoints, counts, [*scope, "time"], "inner")
        .groupBy(*keys)
        .agg(
            F.sum(sign * overlaps).alias("overlapping_legs"),
            F.sum(F.when(at_answer, sign * (others_answered - ended))).alias(
                "active_at_answer"
            ),
        )
        .filter(F.col("overlapping_legs") > 0)
    )


def call_quality_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report answer, success and drop metrics with mean setup and talk times."""
    return quality_rollup(read_calls(spark, inputs))


def pair_call_legs(
    spark: SparkSession, inputs: Inputs, tolerance: int = TOLERANCE
) -> DataFrame:
    """Match outgoing legs to incoming legs so that on-net calls are counted once."""
    return pair_legs(read_calls(spark, inputs), tolerance)


def peak_concurrent_calls(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the peak number of concurrent legs per hour across the network."""
    return compute_peak_concurrency(read_calls(spark, inputs))


def overlapping_call_legs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report subscribers on concurrent calls: conferences, shared numbers or cloned SIMs."""
    return find_overlapping_legs(read_calls(spark, inputs))
