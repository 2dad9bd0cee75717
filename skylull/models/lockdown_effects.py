"""Estimate each lockdown's effect on flight duration, controlling for changes in route mix.

Duration is fitted by least squares on route fixed effects and an indicator per lockdown. Centring
within routes removes the fixed effects (the Frisch-Waugh-Lovell theorem), so Spark reduces any
number of flights and routes to normal equations whose size depends only on the lockdown count.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from skylull.functions.codes import ROUTE
from skylull.operators.calendar import Calendar
from skylull.operators.selection import select_legs_with_duration
from skylull.sources.tables import literal_table
from skylull.study import DEFAULT_STUDY, Study

EFFECT_SCHEMA = "lockdown_name string, flights bigint, effect_seconds double"


def estimate_duration_effects(
    tracked_df: DataFrame, lockdowns: Calendar, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each lockdown's flight count and coefficient (null if it is not identifiable)."""
    moments = (
        _compute_centred_moments(tracked_df, lockdowns, study).collect()
        if lockdowns
        else []
    )
    shape = (len(moments), len(lockdowns))
    patterns, reference_patterns, centred_patterns = (
        np.array([row[name] for row in moments], dtype=float).reshape(shape)
        for name in ("pattern", "anchor", "centred_pattern")
    )
    counts = patterns.astype(int).T @ np.array(
        [row.flights for row in moments], dtype=int
    )
    gram = patterns.T @ centred_patterns
    response = patterns.T @ np.array(
        [row.centred_duration for row in moments], dtype=float
    )

    # Only contrasts between patterns on the same route are estimable. Computing their span from
    # small integers makes the rank check independent of the scale of the data.
    basis = _row_space_basis(patterns - reference_patterns)
    effects = basis.T @ np.linalg.solve(basis @ gram @ basis.T, basis @ response)
    identifiable = np.isclose((basis**2).sum(axis=0), 1.0, rtol=0, atol=1e-9)

    rows = [
        (period.name, int(count), float(effect) if is_identifiable else None)
        for period, count, effect, is_identifiable in zip(
            lockdowns, counts, effects, identifiable
        )
    ]
    return literal_table(tracked_df.sparkSession, rows, EFFECT_SCHEMA)


def _compute_centred_moments(
    tracked_df: DataFrame, lockdowns: Calendar, study: Study
) -> DataFrame:
    """Sum route-centred values by indicator ``pattern`` and ``anchor`` (its minimum per route).

    A calendar of k periods has at most 2k + 1 patterns, which bounds the result size.
    """
    pattern = array(*(period.contains("firstseen").cast("int") for period in lockdowns))
    grouped_df = (
        select_legs_with_duration(tracked_df, col("duration") < study.duration_cap)
        .groupBy(*ROUTE, pattern.alias("pattern"))
        .agg(F.count("*").alias("flights"), F.sum("duration").alias("duration"))
    )
    route_window = Window.partitionBy(*ROUTE)
    flights = col("flights")
    totals = [
        col("duration"),
        *(flights * col("pattern")[i] for i in range(len(lockdowns))),
    ]
    share = flights / F.sum(flights).over(route_window)
    deviations = array(
        *(total - share * F.sum(total).over(route_window) for total in totals)
    )
    duration, *indicators = (F.sum(col("deviations")[i]) for i in range(len(totals)))
    return (
        grouped_df.withColumns(
            {"anchor": F.min("pattern").over(route_window), "deviations": deviations}
        )
        .groupBy("pattern", "anchor")
        .agg(
            F.sum(flights).alias("flights"),
            duration.alias("centred_duration"),
            array(*indicators).alias("centred_pattern"),
        )
    )


def _row_space_basis(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the row space of ``matrix``, one vector per row."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    return eigenvectors.T[eigenvalues > 1e-9]
