"""Delay models for filed flights: arrival delay at departure, and late departure from the plan.

Categorical codes are hashed into a fixed number of features, so no vocabulary has to be collected
and null or unseen codes contribute nothing to a prediction.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date
from typing import ClassVar

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.util import MLReadable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, least, lit, month, signum, substring, when

from skylull.functions.times import midnight
from skylull.operators.reshaping import stack
from skylull.sources.scratch import cached, materialize
from skylull.sources.storage import Storage
from skylull.study import DEFAULT_STUDY, Study

NUM_HASH_FEATURES = 2**14


class DelayModel(ABC):
    """Base model over current filed flights, saved by ``fit`` and loaded by ``score``."""

    _fitted_type: ClassVar[type[MLReadable]]
    _source_columns: ClassVar[tuple[str, ...]]

    def __init__(self, path: str, study: Study = DEFAULT_STUDY) -> None:
        self._path = path
        self._study = study

    def fit(self, flights_df: DataFrame) -> None:
        spark = flights_df.sparkSession
        features = self._inputs()
        labelled_df = self._usable(flights_df).select(
            self._label().alias("label"),
            *(col.alias(name) for name, col in features.items())
        )
        # Two rows with null features act as a weak prior and keep the training set non-empty.
        prior_df = spark.range(2, numPartitions=1).select(
            F.col("id").cast("double").alias("label")
        )
        train_df = _hash_features(stack([labelled_df, prior_df]), features).select(
            "label", "features"
        )
        with Storage(spark).staged(self._path) as staging_dir, cached(train_df):
            self._estimator().fit(train_df).save(staging_dir)

    def score(self, flights_df: DataFrame) -> DataFrame:
        features = self._inputs()
        model = self._fitted_type.load(self._path)
        scored_df = model.transform(
            _hash_features(flights_df.withColumns(features), features)
        )
        return scored_df.select("flight_id", *self._outputs())

    def backtest(self, flights_df: DataFrame, split_date: date) -> DataFrame:
        """Train on filed departures before ``split_date`` and score the other labelled flights."""
        required_cols = dict.fromkeys(
            ["flight_id", "filed_departure", *self._source_columns]
        )
        labelled_df = materialize(self._usable(flights_df).select(*required_cols))
        is_before_split = F.col("filed_departure") < midnight(split_date)
        self.fit(labelled_df.where(is_before_split))
        return self.score(labelled_df.where(~is_before_split))

    def _usable(self, flights_df: DataFrame) -> DataFrame:
        return flights_df.where(self._label().isNotNull())

    @abstractmethod
    def _inputs(self) -> dict[str, Column]:
        """Return feature columns by name. Numeric ones are continuous; strings are categorical."""

    @abstractmethod
    def _label(self) -> Column: ...

    @abstractmethod
    def _estimator(self) -> Estimator: ...

    @abstractmethod
    def _outputs(self) -> list[Column]: ...


class ArrivalDelayModel(DelayModel):
    """Predicts arrival delay as the departure delay plus a learned en-route change.

    Training labels are clipped to +/- ``max_change_seconds``. Larger changes mostly come from bad
    timestamps, and such outliers would distort a least-squares fit.
    """

    _fitted_type = LinearRegressionModel
    _source_columns = (
        "destination",
        "ac_operator",
        "market_segment",
        "filed_duration",
        "delay_departure",
        "delay_arrival",
    )

    def __init__(
        self, path: str, study: Study = DEFAULT_STUDY, max_change_seconds: float = 2400
    ) -> None:
        super().__init__(path, study)
        self._max_change = max_change_seconds

    def _inputs(self) -> dict[str, Column]:
        duration = F.col("filed_duration")
        is_plausible = duration.between(1, self._study.duration_cap)
        return {
            "filed_hours": when(is_plausible, duration / 3600),
            "implausible_plan": (~is_plausible).cast("double"),
            "ac_operator": F.col("ac_operator"),
            "market_segment": F.col("market_segment"),
            "destination_region": substring("destination", 1, 2),
            "month": month("filed_departure").cast("string"),
        }

    def _label(self) -> Column:
        delay_change = (F.col("delay_arrival") - F.col("delay_departure")).cast(
            "double"
        )
        return signum(delay_change) * least(F.abs(delay_change), lit(self._max_change))

    def _estimator(self) -> Estimator:
        return LinearRegression(regParam=10.0, maxIter=20, tol=1e-4, solver="l-bfgs")

    def _outputs(self) -> list[Column]:
        predicted_delay = F.col("delay_departure") + F.col("prediction")
        return [F.col("delay_arrival"), predicted_delay.alias("predicted_delay")]


class LateDepartureModel(DelayModel):
    """Predicts the probability of a late departure from flight plan features."""

    _fitted_type = LogisticRegressionModel
    _source_columns = ("origin", "ac_operator", "market_segment", "delay_departure")

    def _inputs(self) -> dict[str, Column]:
        return {
            "time_of_day": hour("filed_departure") / 12,
            "month": month("filed_departure").cast("string"),
            "origin": F.col("origin"),
            "ac_operator": F.col("ac_operator"),
            "market_segment": F.col("market_segment"),
        }

    def _label(self) -> Column:
        return (F.col("delay_departure") > self._study.late_after).cast("double")

    def _estimator(self) -> Estimator:
        # Disable standardisation so that rare codes, which have the least support, shrink the most.
        return LogisticRegression(
            regParam=3e-4, standardization=False, maxIter=20, tol=1e-4
        )

    def _outputs(self) -> list[Column]:
        return [
            self._label().cast("boolean").alias("is_late"),
            vector_to_array("probability")[1].alias("late_probability"),
        ]


def _hash_features(df: DataFrame, input_cols: Iterable[str]) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hasher.transform(df)
