"""Generalized linear models that predict trip duration and card payment probability.

Features are coarsely binned, so trips are aggregated into weighted cells before fitting. Solver
cost is bounded by the number of feature combinations, not by the size of the archive.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cubemill.functions.times import HOUR_SLOTS, hour_slot
from cubemill.operators.frames import aggregate, repartition_small_input
from cubemill.schema import CARD
from cubemill.workspace import materialize

# Zone ids are bucketed modulo this value. This avoids fitting a vocabulary, and an unseen zone
# simply has no learned effect of its own.
_ZONE_SLOTS = 509

# Ranges from 0 at 0.1 miles to just under 7 at 100 miles.
_LOG_DISTANCE = "ln(10 * least(greatest(trip_distance, 0.1D), 100D))"

# Categorical feature name -> (SQL expression, cardinality).
_CATEGORIES = {
    "zone_slot": (f"pmod(pulocationid, {_ZONE_SLOTS})", _ZONE_SLOTS),
    "hour_slot": (hour_slot("pickup_time"), HOUR_SLOTS),
    "distance_band": (f"INT({_LOG_DISTANCE} * 2)", 14),
}
_NUMBERS = {"log_distance": f"rint({_LOG_DISTANCE} * 8) / 8"}

_PENALTY = 0.001


@dataclass(frozen=True)
class _Regression:
    """An L2-regularized GLM over the categorical features and the given numeric features."""

    family: str
    numbers: Mapping[str, str]
    untrained_guess: float

    def fit(self, trips: DataFrame, label_expr: str) -> PipelineModel | None:
        """Fit on cells labelled by the aggregate ``label_expr``; return None for empty input."""
        cells = aggregate(
            trips, self._features, f"{label_expr} AS label", "count(*) AS weight"
        )
        cells = materialize(cells, "training-cells")
        if cells.isEmpty():
            return None
        for name, (_, size) in _CATEGORIES.items():
            cells = cells.withMetadata(
                name, {"ml_attr": {"type": "nominal", "num_vals": size}}
            )
        return self._pipeline().fit(repartition_small_input(cells))

    def predict(self, model: PipelineModel | None, trips: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        if model is None:
            return trips.withColumn("prediction", lit(self.untrained_guess))
        scored = model.transform(trips.selectExpr("*", *self._features))
        return scored.select(*trips.columns, "prediction")

    @property
    def _features(self) -> list[str]:
        categorical = {name: expr for name, (expr, _) in _CATEGORIES.items()}
        return [
            f"{expr} AS {name}"
            for name, expr in {**categorical, **self.numbers}.items()
        ]

    def _pipeline(self) -> Pipeline:
        encoded_cols = [f"{name}_flags" for name in _CATEGORIES]
        return Pipeline(
            stages=[
                OneHotEncoder(
                    inputCols=list(_CATEGORIES), outputCols=encoded_cols, dropLast=False
                ),
                VectorAssembler(
                    inputCols=[*encoded_cols, *self.numbers], outputCol="features"
                ),
                GeneralizedLinearRegression(
                    family=self.family, weightCol="weight", regParam=_PENALTY, maxIter=5
                ),
            ]
        )


@dataclass(frozen=True)
class DurationModel:
    """Linear regression of log trip duration on distance, hour and zone."""

    model: PipelineModel | None

    _REGRESSION = _Regression("gaussian", _NUMBERS, untrained_guess=math.log(600))

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit the model. Input trips must have a positive ``duration``."""
        return cls(cls._REGRESSION.fit(trips, "avg(ln(duration))"))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the ``predicted_seconds`` column."""
        scored = self._REGRESSION.predict(self.model, trips)
        return scored.selectExpr(*trips.columns, "exp(prediction) AS predicted_seconds")


@dataclass(frozen=True)
class CardModel:
    """Logistic regression of card payment on distance, hour, zone and passenger count."""

    model: PipelineModel | None

    _REGRESSION = _Regression(
        "binomial",
        {**_NUMBERS, "party_size": "least(greatest(passenger_count, 0), 9)"},
        untrained_guess=0.5,
    )

    @classmethod
    def fit(cls, trips: DataFrame) -> "CardModel":
        """Fit the model. Input trips must have been paid by card or in cash."""
        # Additive smoothing keeps the log-odds finite when a cell has only one payment type.
        card_share = f"(count_if(payment_type = {CARD}) + 0.001D) / (count(*) + 0.002D)"
        return cls(cls._REGRESSION.fit(trips, card_share))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the ``card_probability`` column."""
        scored = self._REGRESSION.predict(self.model, trips)
        return scored.withColumnRenamed("prediction", "card_probability")
