"""Tests for holdout accuracy on the sample tables and recovery of known synthetic effects."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skylull import DEFAULT_STUDY, Inputs
from skylull.models.bootstrap import bootstrap_delay_change_intervals
from skylull.models.delays import ArrivalDelayModel, LateDepartureModel
from skylull.models.recovery_clusters import cluster_recovery_profiles
from skylull.models.traffic_forecast import forecast_departures
from skylull.models.traffic_loss import estimate_lockdown_losses
from skylull.operators.parsing import parse_tracked
from skylull.queries.estimates import FORECAST_FROM, TEST_FROM, predict_market_segment
from tests.support.comparison import collect_sorted
from tests.support.flights import LOCKDOWNS, raw_tracked, scope, tracked_row


@pytest.fixture(scope="module")
def sample(spark, data_root) -> Inputs:
    return Inputs.in_folder(spark, str(data_root / "sf0.01"))


def test_arrival_model_beats_departure_delay_baseline(sample, tmp_path):
    flights_df = sample.current_filed()
    model = ArrivalDelayModel(str(tmp_path / "model"))
    departures_df = flights_df.select("flight_id", "delay_departure")
    scored_df = model.backtest(flights_df, TEST_FROM).join(departures_df, "flight_id")
    ids, actual, predicted, baseline = np.array(collect_sorted(scored_df)).T
    assert np.abs(predicted - actual).mean() < 0.9 * np.abs(baseline - actual).mean()

    inference_df = flights_df.drop(
        "actual_arrival", "actual_distance_nm", "source_path"
    )
    inference_rows = collect_sorted(
        model.score(inference_df.withColumn("delay_arrival", lit(0)))
    )
    assert set(zip(ids, predicted)) <= {(row[0], row[2]) for row in inference_rows}


def test_late_departure_auc_exceeds_threshold(sample, tmp_path):
    scored_df = LateDepartureModel(str(tmp_path / "model")).backtest(
        sample.current_filed(), TEST_FROM
    )
    _, is_late, probability = np.array(collect_sorted(scored_df)).T
    auc = np.greater.outer(probability[is_late == 1], probability[is_late == 0]).mean()
    assert auc > 0.63


def test_market_segment_accuracy_exceeds_threshold(spark, data_root):
    predictions = collect_sorted(
        predict_market_segment(spark, str(data_root / "sf0.01")).dropna()
    )
    assert np.mean([actual == predicted for _, actual, predicted in predictions]) > 0.9


def test_forecast_beats_naive_baseline_without_data_leakage(sample):
    tracked_df = sample.tracked()
    august_df = tracked_df.where("trunc(firstseen, 'month') = DATE '2022-08-01'")
    baseline = Counter(dict(collect_sorted(august_df.groupBy("origin").count())))
    result = collect_sorted(forecast_departures(tracked_df, FORECAST_FROM))
    error = sum(abs(forecast - actual) for _, _, actual, forecast in result)
    assert error < 0.9 * sum(
        abs(baseline[origin] - actual) for origin, _, actual, _ in result
    )

    history_df = tracked_df.where(col("firstseen") < FORECAST_FROM)
    history_only_result = collect_sorted(forecast_departures(history_df, FORECAST_FROM))
    assert [row[3] for row in history_only_result] == pytest.approx(
        [row[3] for row in result]
    )


def test_bootstrap_does_not_depend_on_partitioning(sample):
    flights_df = sample.current_filed()
    intervals = collect_sorted(bootstrap_delay_change_intervals(flights_df))
    assert intervals and intervals == collect_sorted(
        bootstrap_delay_change_intervals(flights_df.repartition(5))
    )


def test_identical_profiles_share_cluster_with_fewer_than_k_distinct_profiles(spark):
    rows = [
        tracked_row(f"{year}-01-01 10:00:00", origin=origin)
        for origin, year in (("A", 2019), ("B", 2019), ("B", 2019), ("C", 2022))
    ]
    result_df = cluster_recovery_profiles(
        parse_tracked(raw_tracked(spark, *rows)), min_flights=1
    )
    clusters = collect_sorted(result_df.select("origin", "cluster", "distance"))
    assert clusters == [("A", 1, 0), ("B", 1, 0), ("C", 0, 0)]


def test_separates_injected_loss_from_trend_seasonality_and_covid_decline(spark):
    study = DEFAULT_STUDY
    lockdown = next(iter(LOCKDOWNS))
    rows, cancelled = [], Counter()
    for day_offset in range(study.day_count):
        day = study.first_day + timedelta(days=day_offset)
        level = 1.05 ** (day_offset / 365) * np.exp(
            -0.2 * np.cos(2 * np.pi * day_offset / 365.25)
        )
        level *= 0.6 if study.covid_start <= day < study.covid_end else 1
        for destination, base_flights, loss_rate in (
            ("EGLL", 20, 0.75),
            ("LFPG", 10, 0),
        ):
            planned = int(base_flights * level + 0.5)
            lost = (
                int(planned * loss_rate) if lockdown.start <= day < lockdown.end else 0
            )
            cancelled[lockdown.name, destination] += lost
            rows += [tracked_row(f"{day} 12:00:00", destination=destination)] * (
                planned - lost
            )

    tracked_df = parse_tracked(raw_tracked(spark, *rows))
    losses = estimate_lockdown_losses(tracked_df, scope(spark), LOCKDOWNS).collect()

    assert len(losses) == 2 * len(LOCKDOWNS)
    for row in losses:
        injected_loss = cancelled[row.lockdown_name, row.destination]
        assert row.lost_flights == pytest.approx(
            injected_loss, abs=0.05 * row.expected_flights
        )
