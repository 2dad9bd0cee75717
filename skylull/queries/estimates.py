"""Queries for effect estimates, confidence intervals, clustering and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skylull.models.bootstrap import bootstrap_delay_change_intervals
from skylull.models.delays import ArrivalDelayModel, LateDepartureModel
from skylull.models.lockdown_effects import estimate_duration_effects
from skylull.models.recovery_clusters import cluster_recovery_profiles
from skylull.models.segments import SegmentModel
from skylull.models.traffic_forecast import forecast_departures
from skylull.models.traffic_loss import estimate_lockdown_losses
from skylull.sources.inputs import Inputs
from skylull.sources.scratch import scratch_path

# Train/test cutoff: train on flights with an earlier filed departure, and test on the rest.
TEST_FROM = date(2022, 1, 1)
# The forecast is evaluated on the last three months of the study.
FORECAST_FROM = date(2022, 9, 1)


def bootstrap_delay_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% confidence interval for each airport's COVID-era change in departure delay."""
    return bootstrap_delay_change_intervals(
        Inputs.in_folder(spark, data_dir).current_filed()
    )


def lockdown_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lockdown's effect on flight duration, controlling for route mix."""
    inputs = Inputs.in_folder(spark, data_dir)
    return estimate_duration_effects(inputs.tracked(), inputs.lockdowns())


def counterfactual_traffic_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flights lost per route and lockdown, net of seasonality, growth and the downturn."""
    inputs = Inputs.in_folder(spark, data_dir)
    return estimate_lockdown_losses(
        inputs.tracked(), inputs.scope(), inputs.lockdowns()
    )


def cluster_airport_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports by their traffic decline and recovery profiles."""
    return cluster_recovery_profiles(Inputs.in_folder(spark, data_dir).tracked())


def forecast_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual departures per airport for the last months of the study."""
    return forecast_departures(
        Inputs.in_folder(spark, data_dir).tracked(), FORECAST_FROM
    )


def predict_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival delay predicted at the gate and the actual delay for 2022 flights."""
    flights = Inputs.in_folder(spark, data_dir).current_filed()
    return ArrivalDelayModel(scratch_path(spark, "model")).backtest(flights, TEST_FROM)


def predict_late_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late departure for 2022 flights, using only flight plan data."""
    flights = Inputs.in_folder(spark, data_dir).current_filed()
    return LateDepartureModel(scratch_path(spark, "model")).backtest(flights, TEST_FROM)


def predict_market_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the market segment for 2022 flights and for all unlabelled flights."""
    inputs = Inputs.in_folder(spark, data_dir)
    model = SegmentModel(scratch_path(spark, "model"), inputs.aircraft())
    return model.backtest(inputs.current_filed(), TEST_FROM)
