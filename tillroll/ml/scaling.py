"""Model input features, their order and their standardization parameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, stddev_pop, when

from tillroll.ml.versions import get_deployed_dir
from tillroll.operators.distributions import unpivot_features
from tillroll.sources.schemas import MODEL_INPUTS_SCHEMA
from tillroll.sources.tables import (
    InputError,
    read_table,
    create_literal_df,
    write_table,
)

MAX_INPUTS = 1000


class ModelInput(NamedTuple):
    """One row of the ``model_inputs`` table. Values are scaled as (value - center) / spread."""

    feature: str
    slot: int
    center: float
    spread: float
    seen_min: float
    seen_max: float


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes a model's input features, which are stored in slot order."""

    inputs: Sequence[ModelInput]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Fit means and population standard deviations. Constant features are only centered."""
        min_value = F.min("value")
        max_value = F.max("value")
        is_constant = min_value == max_value
        stats_df = (
            unpivot_features(train_df, features)
            .groupBy("feature")
            .agg(
                when(is_constant, min_value).otherwise(avg("value")),
                when(is_constant, 1.0).otherwise(stddev_pop("value")),
                min_value,
                max_value,
            )
        )
        stats = {name: values for name, *values in stats_df.collect()}
        return cls(
            [ModelInput(name, slot, *stats[name]) for slot, name in enumerate(features)]
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FeatureScaler:
        """Load the scaler from the ``model_inputs`` table in a model directory."""
        inputs_df = read_table(
            spark, get_deployed_dir(spark, model_dir), "model_inputs"
        )
        inputs = [
            ModelInput(*row) for row in inputs_df.orderBy("slot").take(MAX_INPUTS + 1)
        ]
        if not 0 < len(inputs) <= MAX_INPUTS:
            raise InputError(
                f"the model in {model_dir} must have 1 to {MAX_INPUTS} inputs"
            )
        if [entry.slot for entry in inputs] != list(range(len(inputs))):
            raise InputError(
                f"the inputs of the model in {model_dir} must fill each slot once"
            )
        return cls(inputs)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the ``model_inputs`` table to a model directory."""
        write_table(self.table(spark).coalesce(1), model_dir, "model_inputs")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per model input."""
        return create_literal_df(spark, self.inputs, MODEL_INPUTS_SCHEMA)

    @property
    def features(self) -> list[str]:
        """The feature names in slot order."""
        return [entry.feature for entry in self.inputs]

    def scaled(self) -> Column:
        """Return an array of the standardized feature columns."""
        return array(
            *(
                (col(entry.feature) - entry.center) / entry.spread
                for entry in self.inputs
            )
        )

    def scaled_cells(self, customers: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Unpivot to one row per customer and feature, with ``raw_value`` and ``scaled_value``."""
        inputs_df = broadcast(self.table(customers.sparkSession))
        long_df = customers.unpivot(list(id_cols), self.features, "feature", "value")
        return long_df.join(inputs_df, "feature").select(
            *id_cols,
            "feature",
            col("value").cast("double").alias("raw_value"),
            ((col("value") - col("center")) / col("spread")).alias("scaled_value"),
        )
