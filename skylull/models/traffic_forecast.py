"""Forecast each airport's monthly departures a few months ahead.

Most airports have too few flights to estimate their own seasonality, so the forecast is top-down:
an airport's recent traffic share times a network-wide forecast. The network forecast scales the
last observed month by the seasonal change over the same months in earlier years.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
)

from skylull.functions.times import months_since
from skylull.operators.selection import select_dated_departures
from skylull.sources.scratch import materialize
from skylull.study import DEFAULT_STUDY, Study

# Monthly exponential decay applied to past traffic when computing an airport's share.
SHARE_DECAY_FACTOR = 0.85
# Weight of a year whose forecast season fell in the COVID window; normal years have weight 1.
DISRUPTED_YEAR_WEIGHT = 0.2


def forecast_departures(
    tracked_df: DataFrame,
    first_month: date,
    horizon: int = 3,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Forecast ``horizon`` months from ``first_month``, using only earlier flights.

    Actual flight counts for those months are returned alongside the forecast for evaluation.
    """
    step = col("step")
    monthly_df = materialize(
        select_dated_departures(tracked_df)
        .groupBy("origin", months_since(first_month, "firstseen").alias("step"))
        .count()
        .where(step < horizon)
    )
    recent_flights = F.sum(
        when(step < 0, col("count") * F.pow(lit(SHARE_DECAY_FACTOR), -step))
    )
    airports_df = monthly_df.groupBy("origin").agg(
        recent_flights.alias("recent_flights"),
        array(*(_sum_counts_if(step == offset) for offset in range(horizon))).alias(
            "actual"
        ),
    )
    share = try_divide("recent_flights", monthly_df.agg(recent_flights).scalar())
    network_forecast = _forecast_network_traffic(
        monthly_df.where(step < 0), first_month, horizon, study
    ).scalar()
    return (
        airports_df.where(col("recent_flights").isNotNull())
        .select(
            "origin",
            "recent_flights",
            posexplode("actual").alias("step", "actual_flights"),
        )
        .select(
            "origin",
            add_months(lit(first_month), step).alias("month_start"),
            "actual_flights",
            coalesce(share * network_forecast[step], lit(0.0)).alias(
                "forecast_flights"
            ),
        )
    )


def _forecast_network_traffic(
    history_df: DataFrame, first_month: date, horizon: int, study: Study
) -> DataFrame:
    """Return a single row with an array of monthly forecasts for all airports combined."""
    # Yearly cycles are aligned to the last observed month, which is position 0 of cycle 0.
    month_offset = col("step") + 1
    position = pmod(month_offset, lit(12))
    cycles_df = history_df.groupBy(
        floor(month_offset / 12).cast("int").alias("cycle")
    ).agg(
        *(
            _sum_counts_if(position == n % 12).alias(f"month_{n}")
            for n in range(horizon + 1)
        )
    )
    cycle, baseline = col("cycle"), col("month_0")
    cycles_df = cycles_df.withColumn(
        "same_month", add_months(lit(first_month), cycle * 12)
    )
    is_disrupted = study.covid.covers("same_month")
    weight = when(
        (cycle < 0) & (baseline > 0),
        when(is_disrupted, DISRUPTED_YEAR_WEIGHT).otherwise(1),
    )
    last_observed = F.sum(when(cycle == 0, baseline))
    seasonal_factors = [
        coalesce(F.sum(weight * col(f"month_{n}")) / F.sum(weight * baseline), lit(1.0))
        for n in range(1, horizon + 1)
    ]
    return cycles_df.agg(
        array(*(last_observed * factor for factor in seasonal_factors))
    )


def _sum_counts_if(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
