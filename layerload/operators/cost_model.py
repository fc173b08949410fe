"""Predict a booking's cost from its hotel, room and season.

The model is a median polish (Tukey, 1977) of log costs: a baseline cost times one factor per term. Medians are robust
to outliers such as misplaced decimal points, and an unseen hotel or room gets a factor of 1. The bookings are scanned
once and aggregated by hotel, room and month; all fitting runs on those aggregates.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.functions.values import finite_or_null
from layerload.operators.joins import lookup_join
from layerload.session import materialize
from layerload.sources import files

_FEATURES = {
    "hotel_id": "bigint",
    "room_type": "string",
    "room_kind": "string",
    "month": "int",
}

# Each term is fitted to the residuals of the preceding terms.
_TERMS = (("room_kind",), ("month",), ("hotel_id",), ("hotel_id", "room_type"))

# An effect is shrunk by half when it is this many standard errors of its group mean away from zero.
_SHRINKAGE_STRENGTH = 2.0
_MAX_LOG_COST = 700.0


def _with_features(bookings_df: DataFrame) -> DataFrame:
    room_kind = F.lower(F.trim(F.substring_index("room_type", ",", 1)))
    return bookings_df.withColumns(
        {"room_kind": room_kind, "month": F.month("booking_date")}
    )


def _weighted_median(value: Column) -> Column:
    """Return the median weighted by booking count.

    Rounding to three decimal places bounds the number of distinct values, and therefore the aggregate's memory use.
    """
    return F.percentile(F.rint(value * 1000) / 1000, 0.5, F.col("bookings"))


@dataclass(frozen=True)
class CostModel:
    """A cost model stored in ``folder``. ``level`` is the baseline log cost, or None if there was no training data.

    Bookings must have ``hotel_id``, ``room_type`` and a date-typed ``booking_date``.
    """

    spark: SparkSession
    folder: str
    level: float | None

    @classmethod
    def fit(cls, bookings_df: DataFrame, cost_col: str, model_dir: str) -> CostModel:
        """Fit the model on bookings with a positive, finite ``cost_col`` and save it to a new directory."""
        log_cost = F.log(cost_col)
        training_df = _with_features(
            bookings_df.filter(finite_or_null(F.col(cost_col)) > 0)
        )
        stats_df = training_df.groupBy(*_FEATURES).agg(
            F.count("*").alias("bookings"),
            F.percentile(F.rint(log_cost * 100) / 100, 0.5).alias("log_cost"),
            F.stddev(log_cost).alias("spread"),
        )
        stats_df = materialize(stats_df, f"{model_dir}/cells")
        baseline, noise_stddev = stats_df.agg(
            _weighted_median(F.col("log_cost")), _weighted_median(F.col("spread"))
        ).collect()[0]
        model = cls(bookings_df.sparkSession, model_dir, baseline)

        effect = F.col("effect")
        penalty = (_SHRINKAGE_STRENGTH * (noise_stddev or 0.0)) ** 2 / F.col("bookings")
        shrunk_effect = F.coalesce(
            F.try_divide(effect**3, effect**2 + penalty), F.lit(0.0)
        )
        for index, term in enumerate(_TERMS):
            grouped = model._with_estimate(stats_df, _TERMS[:index]).groupBy(*term)
            median_residual = _weighted_median(F.col("log_cost") - F.col("estimate"))
            effects_df = grouped.agg(
                median_residual.alias("effect"), F.sum("bookings").alias("bookings")
            )
            effects_df.select(*term, shrunk_effect.alias("effect")).write.parquet(
                model._term_folder(term)
            )
        files.create_text_atomically(
            model.spark, model_dir, "settings.json", json.dumps({"level": baseline})
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> CostModel:
        return cls(
            spark,
            model_dir,
            **json.loads(files.read_text(spark, f"{model_dir}/settings.json")),
        )

    def _term_folder(self, term: Sequence[str]) -> str:
        return f"{self.folder}/by-{'-'.join(term)}"

    def _with_estimate(
        self, df: DataFrame, terms: Sequence[Sequence[str]]
    ) -> DataFrame:
        df = df.withColumn("estimate", F.lit(self.level).cast("double"))
        updated_estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
        for term in terms:
            schema = ", ".join(
                [*(f"{name} {_FEATURES[name]}" for name in term), "effect double"]
            )
            effects_df = self.spark.read.schema(schema).parquet(self._term_folder(term))
            df = (
                lookup_join(df, effects_df, term, "left")
                .withColumn("estimate", updated_estimate)
                .drop("effect")
            )
        return df

    def predict(
        self, bookings_df: DataFrame, output_col: str = "predicted_cost"
    ) -> DataFrame:
        """Add the predicted cost, which is positive and finite, or null if the model had no training data."""
        estimate = F.col("estimate")
        clipped_estimate = F.when(
            F.abs(estimate) > _MAX_LOG_COST, F.signum(estimate) * _MAX_LOG_COST
        ).otherwise(estimate)
        scored_df = self._with_estimate(_with_features(bookings_df), _TERMS)
        return scored_df.select(
            *bookings_df.columns, F.exp(clipped_estimate).alias(output_col)
        )
