"""Estimate flights lost per route and lockdown, net of the overall pandemic downturn.

A Poisson regression is fitted to daily traffic on non-lockdown days, with terms for trend,
seasonality, weekday and a piecewise-linear downturn over the COVID window. Its predictions for
lockdown days give the counterfactual traffic, which is allocated to routes by their traffic shares
on nearby non-lockdown days.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    to_date,
    try_divide,
    when,
)

from skylull.functions.codes import ROUTE
from skylull.functions.periods import BoundaryMode
from skylull.operators.calendar import Calendar
from skylull.operators.reshaping import stack
from skylull.operators.scope import ScopeFilter
from skylull.operators.selection import filter_without_pushdown
from skylull.sources.scratch import (
    broadcast_if_few_rows,
    materialize,
    materialize_with_metrics,
)
from skylull.sources.tables import empty_table
from skylull.study import Study

LOSS_SCHEMA = (
    "lockdown_name string, origin string, destination string, lockdown_days bigint, "
    "observed_flights bigint, expected_flights double, lost_flights double, lost_share double"
)

DAYS_PER_YEAR = 365.25
SEASONAL_HARMONICS = 2
DOWNTURN_KNOT_SPACING_DAYS = 30
# Half-life of a non-lockdown day's weight in a route's share, in days from the lockdown.
SHARE_HALF_LIFE_DAYS = 180


def estimate_lockdown_losses(
    tracked_df: DataFrame, scope: ScopeFilter, lockdowns: Calendar
) -> DataFrame:
    """Return observed, counterfactual and lost flights per lockdown and in-scope route.

    The loss is negative for a route with more flights than expected.
    """
    study, day = scope.study, col("day")
    flights_df = scope.keep(tracked_df).select(
        *ROUTE, to_date("firstseen").alias("day")
    )
    counts_df = (
        filter_without_pushdown(
            flights_df, day.between(study.first_day, study.last_day)
        )
        .groupBy(*ROUTE, "day")
        .agg(count("*").alias("flights"))
    )
    route_days_df, undisrupted_count = materialize_with_metrics(
        _flag_disrupted_days(counts_df, lockdowns), count_if(~col("disrupted"))
    )
    if not lockdowns or not undisrupted_count:
        return empty_table(tracked_df.sparkSession, LOSS_SCHEMA)

    totals_df = (
        _weight_days_by_lockdown(
            _estimate_daily_traffic(route_days_df, lockdowns, study), lockdowns
        )
        .groupBy("lockdown_name")
        .agg(
            count_if("covered").alias("lockdown_days"),
            _sum_if_covered("expected").alias("all_expected"),
            F.sum("nearby_flights").alias("all_nearby_flights"),
        )
    )
    routes_df = (
        _weight_days_by_lockdown(route_days_df, lockdowns)
        .groupBy("lockdown_name", *ROUTE)
        .agg(
            _sum_if_covered("flights").alias("observed_flights"),
            F.sum("nearby_flights").alias("nearby_flights"),
        )
    )
    expected = col("all_expected") * try_divide("nearby_flights", "all_nearby_flights")
    lost = expected - col("observed_flights")
    return routes_df.join(
        broadcast_if_few_rows(totals_df, len(lockdowns)), "lockdown_name"
    ).select(
        "lockdown_name",
        *ROUTE,
        "lockdown_days",
        "observed_flights",
        expected.alias("expected_flights"),
        lost.alias("lost_flights"),
        try_divide(lost, expected).alias("lost_share"),
    )


def _flag_disrupted_days(daily_df: DataFrame, lockdowns: Calendar) -> DataFrame:
    """Flag lockdown days, including the end date because its traffic is still atypical."""
    return lockdowns.flag(daily_df, "disrupted", "day", BoundaryMode.WHOLE_DAYS)


def _weight_days_by_lockdown(daily_df: DataFrame, lockdowns: Calendar) -> DataFrame:
    """Pair each day with each lockdown, flag coverage and weight undisrupted days by proximity."""
    distance = greatest(datediff("period.start", "day"), datediff("day", "period.end"))
    weight = F.pow(lit(0.5), distance / SHARE_HALF_LIFE_DAYS)
    return daily_df.withColumn("period", explode(lockdowns.as_array())).withColumns(
        {
            "lockdown_name": col("period.name"),
            "covered": expr(
                BoundaryMode.COVERED_DAYS.test("day", "period.start", "period.end")
            ),
            "nearby_flights": when(col("disrupted"), 0).otherwise(
                col("flights") * weight
            ),
        }
    )


def _sum_if_covered(col_name: str) -> Column:
    return F.sum(when(col("covered"), col(col_name)).otherwise(0))


def _estimate_daily_traffic(
    route_days_df: DataFrame, lockdowns: Calendar, study: Study
) -> DataFrame:
    """Return observed ``flights`` and counterfactual ``expected`` flights for every study day."""
    date_spine_df = route_days_df.sparkSession.range(
        study.day_count, numPartitions=1
    ).select(
        date_add(lit(study.first_day), col("id").cast("int")).alias("day"),
        lit(0).alias("flights"),
    )
    totals_df = (
        stack([route_days_df, date_spine_df])
        .groupBy("day")
        .agg(F.sum("flights").alias("flights"))
    )
    features = _build_day_features(lockdowns, study)
    daily_df = materialize(
        _flag_disrupted_days(totals_df, lockdowns).withColumn("features", features)
    )
    # Light regularisation keeps the fit solvable when features are collinear on the training days.
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="flights",
        predictionCol="expected",
        regParam=1e-5,
        tol=1e-4,
    )
    return regression.fit(daily_df.where("NOT disrupted")).transform(daily_df)


def _build_day_features(lockdowns: Calendar, study: Study) -> Column:
    day_index = f"datediff(day, DATE '{study.first_day}')"
    years = f"{day_index} / {DAYS_PER_YEAR}D"
    seasonality = [
        f"{trig_fn}(2 * pi() * {harmonic} * {years})"
        for harmonic in range(1, SEASONAL_HARMONICS + 1)
        for trig_fn in ("sin", "cos")
    ]
    weekdays = [f"double(weekday(day) = {weekday})" for weekday in range(1, 7)]
    knots = [
        ordinal - study.first_day.toordinal()
        for ordinal in _get_downturn_knots(lockdowns, study)
    ]
    downturn = [
        f"""greatest(0, least(
            ({day_index} - {left}) / {knot - left}, ({right} - {day_index}) / {right - knot}))"""
        for left, knot, right in zip(
            [knots[0] - 1, *knots], knots, [*knots[1:], knots[-1] + 1]
        )
    ]
    return array_to_vector(
        expr(f"array({', '.join([years, *seasonality, *weekdays, *downturn])})")
    )


def _get_downturn_knots(lockdowns: Calendar, study: Study) -> list[int]:
    """Return the knots of the piecewise-linear downturn term, as date ordinals.

    No knot falls inside a lockdown, so the downturn is linearly interpolated across each one.
    """
    first = study.covid_start.toordinal()
    last = study.covid_end.toordinal()
    bounds = [
        day.toordinal() for span in lockdowns.merged() for day in (span.start, span.end)
    ]
    edges = [first, *(min(max(bound, first), last) for bound in bounds), last]
    knots = set()
    for start, end in zip(edges[::2], edges[1::2]):
        num_segments = max(1, (end - start) // DOWNTURN_KNOT_SPACING_DAYS)
        knots.update(
            start + (end - start) * i // num_segments for i in range(num_segments + 1)
        )
    return sorted(knots)
