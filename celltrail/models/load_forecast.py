"""Day-ahead forecast of hourly event counts per cell.

The previous day's count is a noisy predictor for a single cell. The forecast scales the network's
daily seasonality to the cell's level, then adds the cell's residuals from that baseline, smoothed
over neighbouring hours. It models activity, the square root of the count, which stabilises the
variance across busy and quiet hours.

Hours are relative to the cutoff: -1 is the last training hour, and 0 to 23 are forecast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltrail.functions.events import has_cell_and_time
from celltrail.functions.times import DAY, HOUR, floor_div
from celltrail.models import TRIAL_CUTOFF
from celltrail.scratch import materialise
from celltrail.sources.feeds import Inputs, read_events

_HOURS = range(24)

# Smoothing weights, keyed by offset in hours.
_SMOOTHING_KERNEL = {-2: 0.1, -1: 0.2, 0: 0.35, 1: 0.2, 2: 0.1}


def _build_weighted_history(counts: DataFrame, half_weight_days: float) -> DataFrame:
    """Return the network's `activity` and a sample `weight` for each hour before the cutoff.

    Weights decay with age but never reach zero. Hours with few active cells are also down-weighted,
    as they indicate feed gaps or bad timestamps. Cells are counted rather than events, so that a
    spike in one cell does not make normal days look like gaps. Weights sum to 1 per hour of day.
    """
    age = -F.col("hour") / (24 * half_weight_days)
    weight = F.col("weight")
    hour_of_day_window = Window.partitionBy(_hour_of_day())
    return (
        counts.filter(F.col("hour") < 0)
        .groupBy("hour")
        .agg(F.sum(F.sqrt("events")), F.count("*") ** 2 / (1 + age**2))
        .toDF("hour", "activity", "weight")
        .withColumn("weight", weight / F.sum(weight).over(hour_of_day_window))
    )


def _hour_of_day() -> Column:
    return F.pmod("hour", F.lit(24))


def _mean_hourly_activity(activity: Column) -> Column:
    """Return an aggregate expression for the weighted mean of `activity` per hour of day."""
    sums = (
        F.sum(F.when(_hour_of_day() == h, F.col("weight") * activity)) for h in _HOURS
    )
    return F.array(*(F.coalesce(total, F.lit(0.0)) for total in sums))


def _compute_network_seasonality(history: DataFrame) -> list[float]:
    """Return each hour's share of the network's activity on an average day."""
    hourly_means = history.agg(_mean_hourly_activity(F.col("activity"))).first()[0]
    return [activity / (sum(hourly_means) or 1) for activity in hourly_means]


def _build_cell_baselines(counts: DataFrame, history: DataFrame) -> DataFrame:
    """Return the activity baseline of each cell seen before the cutoff.

    `usual_day` holds the mean activity per hour of day, and `level` is its sum. `counted` maps
    hours from -24 on to their event counts. It is used only for reporting, never for training.
    """
    hour = F.col("hour")
    last_two_days = F.collect_list(
        F.when(hour >= -24, F.struct(hour.cast("int"), "events"))
    )
    return (
        counts.join(history, "hour", "left")
        .groupBy("eci")
        .agg(
            _mean_hourly_activity(F.sqrt("events")).alias("usual_day"),
            F.map_from_entries(last_two_days).alias("counted"),
            F.min(hour).alias("first_hour"),
        )
        .filter(F.col("first_hour") < 0)
        .withColumn(
            "level", F.aggregate("usual_day", F.lit(0.0), lambda acc, x: acc + x)
        )
    )


def _expected_events(hour: Column, seasonality: Sequence[float]) -> Column:
    """Return the forecast for `hour` (0 to 23), evaluated on a row of `_build_cell_baselines`."""
    shares = F.lit(list(seasonality))

    def seasonal_baseline(hour_of_day: Column) -> Column:
        return F.col("level") * shares[hour_of_day]

    def residual(offset: int) -> Column:
        hour_of_day = F.pmod(hour + offset, F.lit(24))
        return F.col("usual_day")[hour_of_day] - seasonal_baseline(hour_of_day)

    adjustment = sum(
        weight * residual(offset) for offset, weight in _SMOOTHING_KERNEL.items()
    )
    return F.greatest(seasonal_baseline(hour) + adjustment, F.lit(0.0)) ** 2


def forecast_load(
    events: DataFrame, cutoff: int, half_weight_days: float = 14
) -> DataFrame:
    """Return forecast, actual and previous-day event counts for the 24 hours from `cutoff`.

    Covers each cell seen before the cutoff. All earlier rows are used for training, and those
    `half_weight_days` old get half the weight of new ones.
    """
    if cutoff % HOUR:
        raise ValueError(f"the cutoff must be the start of an hour, got {cutoff}")
    counts = materialise(
        events.filter(has_cell_and_time() & (F.col("event_time") < cutoff + DAY))
        .groupBy("eci", floor_div(F.col("event_time") - cutoff, HOUR).alias("hour"))
        .agg(F.count("*").alias("events"))
    )
    history = materialise(_build_weighted_history(counts, half_weight_days))
    hour = F.col("hour")
    cell_hours = _build_cell_baselines(counts, history).withColumn(
        "hour", F.explode(F.lit(list(_HOURS)))
    )
    return cell_hours.select(
        "eci",
        (hour.cast("long") * HOUR + cutoff).alias("hour_start"),
        F.coalesce(F.col("counted")[hour], F.lit(0)).alias("actual_events"),
        F.coalesce(F.col("counted")[hour - 24], F.lit(0)).alias("previous_day_events"),
        _expected_events(hour, _compute_network_seasonality(history)).alias(
            "forecast_events"
        ),
    )


def forecast_cell_load(
    spark: SparkSession,
    inputs: Inputs,
    cutoff: int = TRIAL_CUTOFF,
    half_weight_days: float = 14,
) -> DataFrame:
    """Return each cell's forecast and actual event counts for the 24 hours from `cutoff`."""
    return forecast_load(read_events(spark, inputs), cutoff, half_weight_days)
